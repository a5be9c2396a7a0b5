"""Structured Streaming variants of the incremental jobs.

Beside the modules lie ``.sql`` files, one per stream: DuckDB SQL over the extract tables stating the
stream's final rows once every input row has arrived. Tests compare each stream with its file.
"""

from __future__ import annotations

from importlib import resources


def all_expected_sql() -> dict[str, str]:
    """Every stream name that has a ``.sql`` file, with its SQL."""
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    }

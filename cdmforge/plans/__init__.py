"""Batch jobs that build the target tables, the refresh that runs them in order, and audit reports.

Beside the job modules lie ``.sql`` files, one per query name: DuckDB SQL over the extract tables
(registered as views under their own names) that states what the query returns. Tests compare each
query's rows with its file. Queries whose result SQL cannot state (streams, refresh runs, estimates)
have no file.
"""

from __future__ import annotations

import re
from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL stating the rows of query ``name``; ``{{other}}`` in it stands for another query's SQL."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"{{(\w+)}}", lambda other: "\n" + expected_sql(other[1]), text)


def all_expected_sql() -> dict[str, str]:
    """Every query name that has a ``.sql`` file, with its SQL."""
    names = [p.name.removesuffix(".sql") for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return {name: expected_sql(name) for name in names}

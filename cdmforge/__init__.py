"""cdmforge: turn an electronic-health-record extract into OMOP common-data-model tables with Spark.

The package is organised as

* ``sources``   reading the extract with declared schemas, and the table sinks (staging, module replacement)
* ``functions`` column expressions (labels, keys, id parsing, era choice, guarded end times)
* ``operators`` DataFrame operators (code lookups, terminology maps, interval and event joins, numbering)
* ``plans``     the batch jobs that build each target table, the refresh that runs them in order, and audit reports
* ``streaming`` Structured Streaming variants of the incremental jobs

Every job is a composition of DataFrame operations; no row passes through Python.
"""

__all__ = ["config", "schemas"]

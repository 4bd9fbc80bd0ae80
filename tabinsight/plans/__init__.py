"""Restaurant-revenue jobs.

Each public job is a function of ``(spark, data_dir)`` that reads the tables it needs
from ``data_dir`` (``restaurants``, ``openings``, ``forecasts``, ``embeddings``) and
returns a DataFrame.  Reference SQL for DuckDB, where SQL can state the result, sits
beside each job as a ``*_SQL`` constant.
"""

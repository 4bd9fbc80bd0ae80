"""tabinsight: DataFrame operators for profiling wide tables and modelling a numeric target.

Every operator takes and returns Spark DataFrames (or standard MLlib models), so the
work runs as Spark SQL / MLlib jobs and scales with the cluster.  Sub-packages:

- ``functions``  column expressions (date parsing, hashing, rounding, vectors)
- ``sources``    readers, declared schemas and typed ingest with quarantine
- ``operators``  reusable table operators (quality, profile, segments, correlation,
                 features, clustering, models, evaluation, explanation, forecasts)
- ``plans``      the restaurant-revenue jobs, one function of (spark, data_dir) each
- ``streaming``  Structured Streaming versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"

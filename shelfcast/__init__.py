"""shelfcast: daily unit-sales forecasting for every product and store at once, on Spark.

The package is organised by layer:

* ``functions`` - column expressions shared by every job (key normalisation, calendar
  flags, keyed random draws, the model's design terms).
* ``sources``   - declared table schemas, readers and writers (Parquet tables, CSV
  export, the model registry, epoch-versioned tables used by the streaming jobs).
* ``operators`` - DataFrame-in, DataFrame-out building blocks: loading, gap filling,
  features, profiles, model fitting, forecasting, evaluation, retraining.
* ``plans``     - the end-to-end jobs: each takes ``(spark, tables_dir)`` and returns
  the result DataFrame of one named query.
* ``streaming`` - Structured Streaming jobs over the sales feed and the request feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

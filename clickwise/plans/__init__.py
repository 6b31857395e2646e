"""Ready-made jobs: each reads a folder of tables and runs one analysis.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns the result as a DataFrame.  Jobs whose purpose
is to persist data (ingest, per-day counters, new totals, folder splits,
exports) also write it below a fresh folder of the session's work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

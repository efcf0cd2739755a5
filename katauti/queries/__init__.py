"""Predefined queries over a folder of input tables stored as ``<table>.parquet``.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job write to a new scratch folder under
``spark.checkpoint.dir``. To keep the output, call the job in :mod:`katauti.plans` or :mod:`katauti.streaming` directly.
"""

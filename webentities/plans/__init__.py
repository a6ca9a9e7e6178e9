"""End-to-end jobs.

``crawl``, ``profiles`` and ``history`` contain the jobs that run on live crawl folders. Functions with the
signature ``job(spark, data_dir)`` run on the Parquet tables in a data folder and return a DataFrame.
Jobs that also write results take ``output``, the path of a new folder; by default they write under
``spark.checkpoint.dir``.
"""

"""Ready-made jobs over a data folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and runs library operators on them.  Jobs
that write output put it in a new folder below ``spark.checkpoint.dir``.
"""

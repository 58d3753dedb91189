"""End-to-end jobs over a data folder.

Each public job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` (one ``<name>.parquet`` per table), runs on Spark and returns a
DataFrame.  Jobs that store results write them under the folder named by
``spark.checkpoint.dir``.
"""

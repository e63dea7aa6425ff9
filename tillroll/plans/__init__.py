"""End-to-end jobs over the stored tables of one folder.

Each job takes a ``SparkSession`` and the folder that holds the stored tables
(one Parquet dataset per table) and returns a DataFrame.  Jobs that publish
tables, files or stream checkpoints work in a fresh folder below the shared
``spark.checkpoint.dir`` and return what they published, read back.
"""

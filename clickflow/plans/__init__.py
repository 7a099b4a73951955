"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``.  Jobs that publish a table write it under
the shared folder named by ``spark.checkpoint.dir`` (``clickflow.session.table_path``,
one folder per input folder) and return what they wrote, read back.
"""

"""Ready-made jobs: each reads a folder of Parquet tables and runs one query.

Every job has the signature ``job(spark, tables_dir, **parameters) -> DataFrame``. Jobs that
store a table (reports, archives, merged costs) write it below the session's checkpoint
folder (``spark.checkpoint.dir``) and return the stored rows.
"""

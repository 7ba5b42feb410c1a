"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``<tables_dir>/<name>.parquet``, runs one report or
pipeline with the brewery preset and returns the result.  Jobs that write a
lake write it under a fresh folder of the session's shared checkpoint folder
(:mod:`tierlake.workspace`).
"""

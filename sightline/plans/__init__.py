"""Jobs: each function takes ``(spark, tables_dir)``, reads the tables it
needs from a folder of ``<name>.parquet`` files, runs one operator chain
with the standard parameters and returns the result (written first where the
job produces a table)."""

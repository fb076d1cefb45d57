"""Named end-to-end queries.  Each takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one ``<table>.parquet`` per table."""

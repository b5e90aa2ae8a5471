"""Jobs and report queries.  Each query takes ``(spark, data_dir)`` and returns a DataFrame."""

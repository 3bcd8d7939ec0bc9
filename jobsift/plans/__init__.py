"""Jobs over stored tables. Each public job takes ``(spark, data_dir)`` and returns a DataFrame."""

"""Jobs over the stored tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""

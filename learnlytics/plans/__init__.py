"""Named jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame."""

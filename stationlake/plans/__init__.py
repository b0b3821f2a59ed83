"""Named jobs: each takes ``(spark, base_dir)``, reads the tables it needs and returns a DataFrame."""

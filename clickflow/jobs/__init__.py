"""Ready-made jobs of (spark, data_dir) returning DataFrames."""

"""Jobs over the four input families; every job takes (spark, data_dir) and returns a DataFrame."""

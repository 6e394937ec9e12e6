"""Jobs: each function takes (spark, data_dir, ...) and returns the DataFrame the job reports."""

"""Runnable jobs that take (spark, data_dir) and return DataFrames."""

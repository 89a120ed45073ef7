"""Batch jobs. Core functions take and return DataFrames; `*_job(spark, data_dir)`
functions read the named tables under a data folder and run the core function."""

"""End-to-end jobs: each reads a data folder of landed tables and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``; parameters
beyond the folder are keyword arguments with the documented defaults.
"""

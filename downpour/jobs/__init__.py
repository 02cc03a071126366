"""Entry points job(spark, data_dir): read the tables from a folder, return one DataFrame."""

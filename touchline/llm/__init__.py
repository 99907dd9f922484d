"""Preparation of text corpora for training language models.

Operators take and return Spark DataFrames; ``jobs`` holds the runnable jobs
``job(spark, data_dir)`` over a folder of Parquet tables. Nothing outside this
subpackage imports it.
"""

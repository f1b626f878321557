"""Operators that clean and prepare a text corpus for training language models.

Each module holds one operator with a general interface on DataFrames and one
query function of ``(spark, data_dir)`` that runs it over the stored tables.
"""

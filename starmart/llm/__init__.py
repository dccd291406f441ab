"""Operators for preparing language-model training data, one module each.

Every operator takes DataFrames and column names and returns a DataFrame; the
functions that take ``(spark, source_dir)`` apply one to a whole landed table.
"""

"""Preparing text corpora for language-model training: deduplication, mixing, scoring, encoding.

Every module holds one operator with a general interface (DataFrames in, DataFrames out) and,
below it, a function ``(spark, tables_dir)`` that applies the operator to a whole table.
"""

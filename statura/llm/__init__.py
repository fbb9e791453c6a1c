"""Operators for preparing text corpora for language-model training.

Each module holds one operator over Spark DataFrames and the job that applies
it to a table folder.  Nothing outside this package imports it.
"""

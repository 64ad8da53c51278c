"""Operators that turn a table of documents into language-model training data.

Every operator takes and returns DataFrames; ``queries`` holds the jobs of
``(spark, tables_dir)`` that apply them to the shared tables.
"""

"""Preparing text corpora for language-model training.

One module per operation; each holds the operator on DataFrames and, at its end, the
job of ``(spark, tables_dir)`` that applies it to a whole table with production settings.
"""

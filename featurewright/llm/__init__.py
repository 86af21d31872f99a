"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and beside it a
job taking ``(spark, data_dir)`` that applies the operator to a whole table.
"""

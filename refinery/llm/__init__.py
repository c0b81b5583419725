"""Operators that prepare web-scale text for language-model training.

Each module holds one operator: a general function over DataFrames, and a job
taking ``(spark, tables_dir)`` that applies it to a whole table.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and, at its end, the ready-made job of
(spark, folder) that applies it to a table of that folder.
"""

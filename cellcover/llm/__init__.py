"""Operators that prepare text for training language models.

Each module holds one operator: DataFrame functions with their own general
parameters, and a `(spark, folder)` job that applies it to a stored table.
"""

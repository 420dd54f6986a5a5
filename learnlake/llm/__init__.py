"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames and a thin ``*_job(spark, root)`` function
that applies it to its table.  Operators read only the columns they are given by name, so
extra columns of any name do no harm.
"""

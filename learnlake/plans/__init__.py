"""Data products.

Each module holds pure ``DataFrame -> DataFrame`` functions for one area and, for each
product, a ``*_job(spark, root, ...)`` entry that scans the tables under ``root`` and
returns the lazy result.  Writers for the products live in :mod:`learnlake.sources.sinks`.
"""

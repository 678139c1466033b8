"""Queries and jobs over a folder of tables.

Every query function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; the ``*_job`` functions also write their results (text lines,
quarantines) to the paths they are given.
"""

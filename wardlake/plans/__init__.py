"""Data lake jobs, organized by domain.

Each module contains DataFrame transformations and entry points that take ``(spark, data_dir)``.
Entry points that write data also take a ``Run``; if it is omitted, they do a trial run in a scratch directory.
"""

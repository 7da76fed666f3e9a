"""Operators that prepare text, chat and embedding tables for model training.

Each module holds one operator with its own general interface and a
``*_job(spark, root, ...)`` function that runs it on the stored tables.
Nothing else in the library depends on this subpackage.
"""

"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with its own general interface, plus the
``*_job(spark, folder)`` function that applies it to a whole table. Nothing
outside this package imports it.
"""

"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface, and a short job that
applies it to the ``documents``, ``embeddings`` or ``pages`` table of a folder.
Nothing else in the library depends on this package.
"""

"""Spark operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies each of them to the
tables of a data folder. Nothing else in the library imports this package.
"""

"""Operators that turn a raw text corpus into training data, each on Spark.

Nothing else in the library imports this subpackage.  Every module holds one
operator with its own interface; ``jobs`` applies them to the tables of a data
folder.
"""

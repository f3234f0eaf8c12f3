"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames of documents or conversations; see the README for
the list.  Nothing outside this package imports it.
"""

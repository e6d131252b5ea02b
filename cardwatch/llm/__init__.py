"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables. Nothing outside this package imports it.
"""

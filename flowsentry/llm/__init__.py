"""Operators that prepare text, vectors and conversations for training language models.

Each module holds one operator with a DataFrame interface; `jobs` applies them to the tables of
a folder. Nothing outside this subpackage imports it.
"""

"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Each module holds one
operator with a general interface; ``jobs`` applies them to stored tables.
"""

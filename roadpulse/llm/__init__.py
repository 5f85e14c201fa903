"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
"""

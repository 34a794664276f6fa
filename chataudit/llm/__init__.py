"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` applies them to the ``documents``
table of a folder. Operators take DataFrames and return DataFrames, work on
whole texts and keep every row.
"""

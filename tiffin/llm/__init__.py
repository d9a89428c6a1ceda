"""Preparing text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with its method
and its rules for odd rows in the docstring. ``tiffin.llm.jobs`` binds them to the tables of
a data folder.
"""

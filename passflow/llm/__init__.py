"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to DataFrames.
``jobs`` applies them to the corpus tables under a root folder.
"""

"""Operators that prepare text and embedding collections for model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a data folder.
"""

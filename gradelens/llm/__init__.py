"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames;
``gradelens.llm.queries`` applies them to the tables of a data directory.
"""

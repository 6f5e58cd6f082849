"""Operators that turn a raw document table into language-model training data.

Every operator is a function from DataFrames to a DataFrame and works on whole
tables and whole texts.  ``jobs`` applies each of them, with production
parameters, to a folder of tables.
"""

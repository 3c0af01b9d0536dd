"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and is imported from its own
module; ``queries`` binds them to the tables of a folder.
"""

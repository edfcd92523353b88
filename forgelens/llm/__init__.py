"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and can be used on its own; the
functions in :mod:`forgelens.llm.queries` apply them to the tables of a store
root. Nothing else in the library depends on this package.
"""

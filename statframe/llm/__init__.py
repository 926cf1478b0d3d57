"""Operators that prepare text corpora and embeddings for language-model training.

Every operator takes DataFrames and returns DataFrames.  Column names are
parameters, so a table may carry any other columns; operators that hand rows
on keep them in one struct column, where their names cannot clash.
"""

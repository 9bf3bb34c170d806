"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator on DataFrames and, where a table folder is the natural input, a
thin query over it. Operators read only the columns they are told to read, so further columns
of any name are harmless. Intermediate tables go to the session's checkpoint folder.
"""

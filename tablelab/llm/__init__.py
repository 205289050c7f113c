"""Operators that prepare text corpora for training language models.

Each module holds one operator on a DataFrame and the job that applies it to
the documents (or embeddings) of a data folder.
"""

"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or page addresses) and
the job that applies it to the tables of a data folder.  Operators read whole
texts and keep every row; code that runs in tasks works on Arrow batches.
"""

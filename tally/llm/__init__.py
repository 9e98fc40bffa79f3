"""Preparing text for language-model training: operators over documents, pages and embeddings.

Each module holds one operator with its own general interface (DataFrames in, DataFrames out);
:mod:`tally.llm.jobs` applies them to the tables of a data folder.
"""

"""Preparation of text corpora for model training: filters, duplicates, archives, search and packing.

Every operator takes DataFrames and returns a DataFrame.  The jobs in
``starweave.llm.jobs`` apply them to the corpus tables of a folder.
"""

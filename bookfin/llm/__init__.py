"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents: exact and near
duplicates, repeated lines, quality, toxicity, personal data, secrets, benchmark
leaks, token counts and source mixing. ``bookfin.llm.jobs`` applies them to the
tables of a folder.
"""

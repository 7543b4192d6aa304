"""Preparing text corpora for training language models, at any size.

Each module holds one operator over a table of documents (an integer id and a
text): removing copies, repeated lines and repeated passages, counting tokens,
finding benchmark passages, scoring toxicity and fluency, weighting documents,
and resolving web captures.  ``jobs`` applies them to a folder of tables.
"""

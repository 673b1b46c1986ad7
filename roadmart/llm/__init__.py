"""Operators for preparing text corpora for language models, one module each.

Every operator takes and returns DataFrames with the columns it needs named by
arguments; further columns of its input do no harm.  ``jobs`` applies them to the
tables of a folder, and ``corpus_pipeline.py`` chains some of them.
"""

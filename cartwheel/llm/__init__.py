"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ``source``
and any further columns) and returns a DataFrame. ``jobs`` applies each of them
to a folder of tables with its production parameters.
"""

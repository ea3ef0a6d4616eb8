"""Prepare text corpora for training language models.

The operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column, and
read ``lang`` or ``source`` where documented. Other columns, regardless of name, are ignored or
passed through unchanged by functions that return documents. Empty input produces empty output.

A word is a sequence of characters other than the six ASCII whitespace characters.
"""

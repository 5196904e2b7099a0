"""Preparing documents for language-model training, one operator per module.

Documents are rows of (doc_id, text, ...). Operators read the columns they need, process
whole texts and return one row per document unless their docstring says otherwise.
"""

"""Preparing text for language models: filtering, deduplication, anonymising, scoring and packing of documents.

Documents are rows with ``doc_id`` (unique integer), ``text``, ``lang`` and ``source``; further columns may come along.
"""

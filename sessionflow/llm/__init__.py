"""Preparing text corpora and embeddings for model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` (or
``vec_id`` and ``embedding``), reads only those columns and ignores others.
"""

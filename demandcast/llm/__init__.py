"""Preparation of training text for language models: cleaning, deduplication, tokenising and packing as Spark jobs.

Each module holds one operator. Operators take and return DataFrames; documents have the columns ``doc_id`` and
``text``, and further columns never influence a result.
"""

"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and sharding.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Nothing else in the library depends on them.
"""

"""Language-model training data preparation: filtering, deduplication, encoding and packing.

Text operators take DataFrames with ``doc_id`` and ``text`` columns; vector operators expect
``vec_id`` and ``embedding``. Token ids are serialised as binary values of little-endian unsigned
32-bit integers, which can be decoded with ``numpy.frombuffer(ids, "<u4")``.
"""

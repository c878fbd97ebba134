"""Operators for preparing large text collections: language identification,
fingerprints, deduplication, toxicity scores, token files, packing, mixing
and nearest-neighbour search, all as Spark jobs over a table of documents.

The shared conventions: a document table has ``doc_id`` and ``text`` (other
columns are ignored unless an operator names them); a null text counts as
empty; operators return new tables keyed by ``doc_id``.
"""

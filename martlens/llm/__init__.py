"""Preparation of text corpora for language-model training.

Every module holds one operation on DataFrames of documents, vectors or files:
deduplication by lines, vectors, fingerprints and long byte strings, quality
rules, sequence packing, language-model scores, tokenisation, language
identification and licence scans. Nothing outside this package uses it.
"""

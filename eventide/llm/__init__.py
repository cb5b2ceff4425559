"""Preparing text corpora for language-model training.

Each module holds one operator and the job that runs it over the corpus
tables: near-duplicate lines and documents, URL and toxicity filters, licence
notices, document fingerprints, web archives, benchmark contamination, token
counts, sequence packing, ranked search, hard negatives and SentencePiece pieces.
"""

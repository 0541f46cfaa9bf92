"""Preparing text corpora for language-model training.

Each module is one job over a table of documents (or web addresses): exact and
near duplicates, language, licences, secrets, address filtering, document
fingerprints, mixing, packing and shuffling.
"""

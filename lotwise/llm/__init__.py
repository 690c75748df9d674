"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of corpus tables (documents, pages, conversations, embeddings, ...).
"""

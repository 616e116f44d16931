"""Operators that turn raw text, web pages and embeddings into training data for language models.

Each module implements one DataFrame operator; ``jobs`` applies them to the tables in a source directory.
Nothing else in the library depends on this package.
"""

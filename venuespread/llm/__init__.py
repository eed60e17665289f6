"""Operators that prepare text and embeddings for training language models.

Each module holds one operator: a DataFrame function with its own general
interface, and a thin query that applies it to the tables of a folder.
"""

"""Operators that turn a document lake into language-model training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the corpus tables (``documents``, ``embeddings``, ``pages``).  Nothing
else in the library imports this subpackage.
"""

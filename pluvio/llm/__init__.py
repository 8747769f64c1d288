"""Operators for preparing language-model training data.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the ``documents``, ``embeddings``, ``pages`` and ``labels`` tables of a
folder. Nothing else in the library depends on this subpackage.
"""

"""Operators that turn raw text collections into training data for language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the ``documents``, ``pages`` and ``embeddings``
tables of a tables folder. Nothing else in the library depends on this
subpackage.
"""

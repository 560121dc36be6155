"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenisation and storage.

Each operator has its own module, and ``queries`` applies the operators to a directory of tables. Nothing
outside this package depends on it.
"""

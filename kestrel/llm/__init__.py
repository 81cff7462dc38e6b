"""Operators that prepare text collections for training language models.

Each module holds one operator with its job over the stored tables; nothing else in
the library depends on this subpackage.
"""

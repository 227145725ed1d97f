"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Conventions shared by all document
operators are described in :mod:`areascore.llm.corpus`, and predefined jobs are in
:mod:`areascore.llm.queries`.
"""

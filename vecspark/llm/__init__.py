"""Operators that prepare a text corpus for training a language model.

Each takes a table of documents with an integer ``doc_id`` column and a ``text`` column. The rest of the library does
not depend on this subpackage.
"""

"""Operators that prepare a text corpus for language-model training.

They take a DataFrame of documents and read only ``doc_id`` and ``text``, so extra columns cannot cause name
collisions. Null text is treated as empty. Nothing else in the library imports this package.
"""

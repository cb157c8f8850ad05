"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. They select only the
columns they need, so extra input columns cannot cause name collisions. Nothing else in the library imports
this package.
"""

"""Operators that prepare a text corpus for model training, over a table of documents."""

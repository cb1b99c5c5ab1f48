"""Operators on text corpora: scoring, searching, joining and encoding of documents."""

"""Readers and writers for the case, census, climate and model tables."""

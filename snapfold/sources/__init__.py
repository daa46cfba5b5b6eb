"""Readers for landed files, the raw archive, JSON documents, recorded feeds and published tables."""

"""Models that transform a document history into published tables."""

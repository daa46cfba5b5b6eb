"""Writers for the raw archive, quarantine, published tables and incremental tables."""

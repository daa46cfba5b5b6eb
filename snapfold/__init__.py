"""Transform streams of full-state JSON snapshots into queryable analytics tables."""

__version__ = "0.1.0"

"""Structured Streaming jobs: the file runner, its monitor, and live tables built from snapshots.

No job uses a watermark. Orders can be updated after months of inactivity, so late data must never
be dropped.
"""

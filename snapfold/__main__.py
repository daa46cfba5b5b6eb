"""Run with ``python -m snapfold``, or pass this file to ``spark-submit``."""

from snapfold.cli import main

main()

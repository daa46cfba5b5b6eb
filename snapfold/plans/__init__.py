"""Predefined jobs. Each takes a session and a directory of recorded feeds, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from snapfold.plans import ingest, predictions, reports, tables

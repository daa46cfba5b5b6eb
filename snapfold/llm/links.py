"""Connected components over an edge list of ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapfold.llm.arrays import component_labels
from snapfold.llm.steps import stored
from snapfold.operators.components import connected_components

LINKS_AT_ONCE = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column edge list ``links`` with its ``component``.

    A component is identified by its minimum node id. Tasks first contract each chunk of a million
    edges into star graphs, which preserve connectivity with fewer edges and shorter paths. This
    reduces the number of join iterations in ``connected_components``.
    """
    links = stored(links.toDF("left", "right"), "links")
    coalesced = links.coalesce(max(1, math.ceil(links.count() / LINKS_AT_ONCE)))
    return connected_components(
        coalesced.mapInArrow(_contract_edges, "left long, right long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack(batch.columns))
        num_edges += len(batch)
        if num_edges >= LINKS_AT_ONCE:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(links: list[np.ndarray]) -> pa.RecordBatch:
    ids, endpoints = np.unique(np.hstack(links), return_inverse=True)
    root_ids = ids[component_labels(len(ids), *endpoints.reshape(2, -1))]
    return pa.record_batch({"left": ids, "right": root_ids})

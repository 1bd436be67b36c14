"""Connected components, with map-side edge contraction before the first shuffle.

A block of edges can be replaced by one star graph per component without changing connectivity
(Lattanzi et al., "Filtering", SPAA 2011). This works like a partial aggregation: the distributed
passes that follow only need to compress the paths that cross blocks.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailstone.llm.support.workers import map_batches
from hailstone.operators.components import find_connected_components
from hailstone.sources.scratch import Scratch

# Contracting a block of this many edges uses about 100 MB of memory.
LINKS_PER_BLOCK = 1 << 20


def find_component_roots(
    links: DataFrame, scratch: Scratch, block_links: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its component's smallest node."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return map(stars, _blocks(batches, block_links))

    edges = scratch.keep(links)
    blocks = edges.coalesce(max(1, math.ceil(edges.count() / block_links)))
    return find_connected_components(
        map_batches(blocks, contract_partition, "node long, root long"), scratch
    )


def stars(links: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array into star graphs rooted at each component's smallest node.

    Returns two rows: the non-root nodes and their roots.
    """
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    roots = nodes[parents]
    return np.array([nodes, roots])[:, nodes != roots]


def _blocks(batches: Iterable[pa.RecordBatch], block_size: int) -> Iterator[np.ndarray]:
    """Yield the edges from the batches in blocks of at most ``block_size``."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= block_size:
            block, buffer = np.hsplit(buffer, [block_size])
            yield block
    yield buffer

"""In-memory algorithms for graphs that Spark has already reduced to a validated size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def index_vertices(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids, with ``src`` and ``dst`` encoded as indices into them."""
    vertex_ids = (
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks).unique().sort()
    )
    src, dst = (
        pc.index_in(edges[column], vertex_ids).to_numpy() for column in ("src", "dst")
    )
    return vertex_ids, src, dst


def label_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with its component's smallest index, using hooking and pointer jumping."""
    parent = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        is_cross_edge = parent[src] != parent[dst]
        src = parent[src[is_cross_edge]]
        dst = parent[dst[is_cross_edge]]
    return parent

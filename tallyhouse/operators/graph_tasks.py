"""NumPy graph algorithms that run within a single task on a bounded subgraph."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREACHED = np.iinfo(np.int64).max


def contract_runs(
    limit: int, with_depths: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's component root and optional depth, per chunk of about ``limit`` edges."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= limit:
            yield _contract_edges(pa.Table.from_batches(buffer), with_depths)
            buffer, edge_count = [], 0
    if edge_count:
        yield _contract_edges(pa.Table.from_batches(buffer), with_depths)


def search(rows: pa.Table) -> pa.Table:
    """Return each reachable node's shortest distance and source; ties go to the smallest source.

    Each input row is either an edge or, if ``b`` is null, a start node ``a`` with its initial
    ``distance`` and ``source``.
    """
    edges = rows.filter(rows["b"].is_valid())
    seeds = rows.filter(rows["b"].is_null()).sort_by("source")
    nodes, (a, b, seed_indices) = _encode_nodes(edges["a"], edges["b"], seeds["a"])
    # Pack the distance and the source's rank into a single integer label.
    step = len(seeds)
    labels = np.full(len(nodes), _UNREACHED)
    np.minimum.at(
        labels, seed_indices, np.int64(seeds["distance"]) * step + np.arange(step)
    )
    _propagate_min_labels(labels, a, b, step)
    reached = np.flatnonzero(labels < _UNREACHED)
    distances, ranks = np.divmod(labels[reached], step)
    arrays = [
        nodes.take(reached),
        distances.astype(np.int32),
        seeds["source"].take(ranks),
    ]
    return pa.table(arrays, ["node", "distance", "source"])


def _contract_edges(edges: pa.Table, with_depths: bool) -> pa.RecordBatch:
    """Find connected components by hooking and pointer jumping.

    The root of each component is its node with the smallest priority value.
    """
    nodes, endpoints = _encode_nodes(edges["a"], edges["b"])
    priority = np.empty(len(nodes), np.int64)
    priority[np.concatenate(endpoints)] = np.concatenate(
        [edges["a_priority"], edges["b_priority"]]
    )
    by_priority = np.argsort(priority, kind="stable")
    nodes, (a, b) = (
        nodes.take(by_priority),
        np.argsort(by_priority)[np.array(endpoints)],
    )

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]

    depth = np.zeros(len(nodes), np.int64)
    if with_depths:
        depth[root != np.arange(len(nodes))] = _UNREACHED
        _propagate_min_labels(depth, a, b, step=1)
    arrays = [nodes, nodes.take(root), depth.astype(np.int32)]
    return pa.record_batch(arrays, ["node", "root", "depth"])


def _encode_nodes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode the columns, returning the distinct node names and per-column indices."""
    names = pa.chunked_array([chunk for column in columns for chunk in column.chunks])
    encoded = names.cast(pa.large_string()).combine_chunks().dictionary_encode()
    offsets = np.cumsum([len(column) for column in columns[:-1]])
    return encoded.dictionary.cast(names.type), np.split(
        encoded.indices.to_numpy(), offsets
    )


def _propagate_min_labels(
    labels: np.ndarray, a: np.ndarray, b: np.ndarray, step: int
) -> None:
    """Relax ``labels`` in place, frontier by frontier, until convergence; edges cost ``step``."""
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    dst = dst[np.argsort(src)]
    degrees = np.bincount(src, minlength=len(labels))
    end_offsets = degrees.cumsum()
    frontier = np.flatnonzero(labels < _UNREACHED)
    while len(frontier):
        counts = degrees[frontier]
        edge_ids = np.arange(counts.sum()) + (
            end_offsets[frontier] - counts.cumsum()
        ).repeat(counts)
        neighbours = dst[edge_ids]
        candidates = labels[frontier].repeat(counts) + step
        improved = candidates < labels[neighbours]
        np.minimum.at(labels, neighbours[improved], candidates[improved])
        frontier = np.unique(neighbours[improved])

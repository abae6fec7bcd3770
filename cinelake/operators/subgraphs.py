"""Partition-local graph algorithms, implemented with NumPy.

Both algorithms are valid on any subset of a graph's edges. Running each partition to convergence, rather than
propagating one hop per shuffle, keeps the number of iterations low on long chains.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MAX_EDGES_PER_CHUNK = 2_000_000


def local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node of the ``source, target`` edges with the ``root`` of its local connected component.

    The root is the component's first node in a pseudorandom order determined by ``seed``.
    """
    for _, nodes, sources, targets in _iter_encoded_edges(batches):
        hashes = pd.util.hash_array(
            nodes.to_numpy(zero_copy_only=False), categorize=False
        )
        order = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
        ranks = np.argsort(order)
        roots = np.arange(len(nodes))
        left, right = ranks[sources], ranks[targets]
        while left.size:
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            roots_differ = roots[left] != roots[right]
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
        yield pa.record_batch({"node": nodes, "root": nodes.take(order[roots[ranks]])})


def local_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a shortest-path search from the sources with ``hops, origin``; yield each improved node's minimum pair."""
    unreached = np.iinfo(np.int64).max
    for edges, nodes, sources, targets in _iter_encoded_edges(batches):
        seed_edges = edges.filter(edges["hops"].is_valid())
        origins = pc.unique(seed_edges["origin"]).sort()
        if not len(origins):
            continue
        # Encode each label as a single integer that sorts by hops, then by origin.
        labels = np.full(len(nodes), unreached)
        origin_indices = pc.index_in(seed_edges["origin"], origins).to_numpy()
        frontier = sources[edges["hops"].is_valid().to_numpy()]
        labels[frontier] = (
            seed_edges["hops"].to_numpy().astype(np.int64) * len(origins)
            + origin_indices
        )
        initial_labels = labels.copy()

        degrees = np.bincount(sources, minlength=len(nodes))
        edge_offsets = np.cumsum(degrees) - degrees
        targets = targets[np.argsort(sources)]
        while frontier.size:
            frontier = np.unique(frontier)
            fanout = degrees[frontier]
            shifts = edge_offsets[frontier] - (np.cumsum(fanout) - fanout)
            neighbours = targets[np.arange(fanout.sum()) + np.repeat(shifts, fanout)]
            candidate_labels = np.repeat(labels[frontier] + len(origins), fanout)
            frontier = neighbours[candidate_labels < labels[neighbours]]
            np.minimum.at(labels, neighbours, candidate_labels)
        improved = np.flatnonzero(labels < initial_labels)
        hops, origin_indices = np.divmod(labels[improved], len(origins))
        yield pa.record_batch(
            {
                "node": nodes.take(improved),
                "hops": hops.astype(np.int32),
                "origin": origins.take(origin_indices),
            }
        )


def _iter_encoded_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Array, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of edges, with their distinct nodes and dictionary-encoded sources and targets."""
    for first_batch in batches:
        chunk = [first_batch]
        while (
            sum(map(len, chunk)) < MAX_EDGES_PER_CHUNK
            and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["source"].chunks + edges["target"].chunks
        ).dictionary_encode()
        yield edges, endpoints.dictionary, *np.split(endpoints.indices.to_numpy(), 2)

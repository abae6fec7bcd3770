"""Per-task NumPy kernels for a tile: a pair of bounded blocks of a large group's members, compared pairwise.

A tile has the columns ``item, crew, groups, subjects`` and ``is_probe``, which distinguishes the two blocks. ``groups``
lists an item's large groups by descending weight, and ``subjects`` gives each group's subject. Output size scales with
the number of rows in a tile, not the number of pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_top_neighbours(tile: pa.Table, count: int, least: int) -> pa.Table:
    """Return the ``count`` members that share the most subjects with each probe, breaking ties by lowest item."""
    probes, members = _split_probes_and_members(tile)
    shared_counts = _count_shared_subjects(probes, _holders(probes, members))
    top_idx = np.argsort(-shared_counts, axis=1, kind="stable")[:, :count]
    probe_idx, rank_idx = np.nonzero(
        np.take_along_axis(shared_counts, top_idx, axis=1) >= least
    )
    member_idx = top_idx[probe_idx, rank_idx]
    arrays = (
        probes["item"].take(probe_idx),
        members["item"].take(member_idx),
        shared_counts[probe_idx, member_idx].astype(np.int64),
    )
    return pa.table(arrays, names=["leader", "other", "shared"])


def count_neighbours(tile: pa.Table, least: int) -> pa.Table:
    """Count each probe's neighbours as ``partners``, weighted by ``crew``, with connectivity-preserving ``other`` edges.

    A pair is counted only in its lowest-weight common group, and therefore in exactly one tile.
    """
    probes, members = _split_probes_and_members(tile)
    membership = _holders(probes, members)
    groups = _flatten_column(probes, "groups")
    parent_idx = pc.list_parent_indices(probes["groups"]).to_numpy()
    is_lower_weight = (
        np.arange(len(groups))
        > np.flatnonzero(groups == tile["group"][0].as_py())[parent_idx]
    )
    counted_elsewhere = _reduce_by_group(
        np.logical_or,
        membership & is_lower_weight[:, None],
        np.diff(parent_idx, prepend=-1) != 0,
    )
    adjacency = (
        _count_shared_subjects(probes, membership) >= least
    ) & ~counted_elsewhere

    # Propagate labels until each probe and member has the lowest probe index in its connected component.
    sentinel = len(probes)
    labels = None
    next_labels = np.arange(sentinel, dtype=np.int32)
    while not np.array_equal(labels, next_labels):
        labels = next_labels
        member_labels = np.where(adjacency, labels[:, None], sentinel).min(
            axis=0, initial=sentinel
        )
        next_labels = np.minimum(
            labels,
            np.where(adjacency, member_labels, sentinel).min(axis=1, initial=sentinel),
        )
        next_labels = next_labels[next_labels]
    probe_idx = np.flatnonzero(adjacency.any(axis=1))
    member_idx = np.flatnonzero(member_labels < sentinel)
    items = pa.chunked_array(
        [
            *probes["item"].take(probe_idx).chunks,
            *members["item"].take(member_idx).chunks,
        ],
        pa.string(),
    )
    neighbour_counts = np.append(
        (adjacency @ members["crew"].to_numpy())[probe_idx],
        np.zeros(len(member_idx), np.int64),
    )
    roots = probes["item"].take(np.append(labels[probe_idx], member_labels[member_idx]))
    return pa.table(
        [items, roots, neighbour_counts], names=["leader", "other", "partners"]
    )


def _split_probes_and_members(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_probe"]), tile.filter(
        pc.invert(tile["is_probe"])
    ).sort_by("item")


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _holders(probes: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a boolean group membership matrix with one row per (probe, group) pair and one column per member."""
    probe_groups = _flatten_column(probes, "groups")
    member_groups = _flatten_column(members, "groups")
    unique_groups, group_idx = np.unique(
        np.append(probe_groups, member_groups), return_inverse=True
    )
    membership = np.zeros((len(unique_groups), len(members)), bool)
    membership[
        group_idx[len(probe_groups) :],
        pc.list_parent_indices(members["groups"]).to_numpy(),
    ] = True
    return membership[group_idx[: len(probe_groups)]]


def _count_shared_subjects(probes: pa.Table, membership: np.ndarray) -> np.ndarray:
    is_new_probe = (
        np.diff(pc.list_parent_indices(probes["groups"]).to_numpy(), prepend=-1) != 0
    )
    is_new_subject = is_new_probe | (
        np.diff(_flatten_column(probes, "subjects"), prepend=-1) != 0
    )
    return _reduce_by_group(
        np.add,
        _reduce_by_group(np.logical_or, membership, is_new_subject).astype(np.int16),
        is_new_probe[is_new_subject],
    )


def _reduce_by_group(
    ufunc: np.ufunc, values: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    return (
        values
        if is_group_start.all()
        else ufunc.reduceat(values, np.flatnonzero(is_group_start), dtype=values.dtype)
    )

"""A directed graph for nearest-neighbour search (Subramanya et al., "DiskANN").

A greedy search finds candidate neighbours for each new point, and robust pruning selects a subset
with diverse directions. Points are inserted in batches, with searches vectorized across each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from brandloom.llm.kernels.arrays import concat_ranges, runs

# Padding value for rows of node ids.
NO_NODE = -1

_BATCH_SIZE = 256
# A beam entry packs the squared distance, node id and an "expanded" flag into one sortable int64.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    A candidate is pruned if it is closer to a selected neighbour than to the point itself by at
    least a factor of `relaxation` (alpha). `entries` is the number of search entry points.
    """

    degree: int = 32
    build_width: int = 64
    relaxation: float = 1.2
    entries: int = 64


def _encode_beam_entries(
    points, queries, nodes: np.ndarray, seen: np.ndarray
) -> np.ndarray:
    """Encode each query's row of nodes as beam entries, leaving `seen` positions empty."""
    rows, columns = np.nonzero(~seen)
    unseen_nodes = nodes[rows, columns]
    diffs = points.take(unseen_nodes, axis=0) - queries.take(rows, axis=0)
    distances = np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64)
    entries = np.full(nodes.shape, _EMPTY_ENTRY)
    entries[rows, columns] = distances << 32 | unseen_nodes << 1
    return entries


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _search_batch(
    points, edges, entry_points: np.ndarray, queries: np.ndarray, width: int
):
    """Return each query's final beam, nearest first, and all nodes expanded during its search."""
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    beams = np.full((len(queries), width), _EMPTY_ENTRY)
    expanded = []
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        candidate_idx = active[:, None], candidates
        new_entries = _encode_beam_entries(
            points, queries[active], candidates, seen[candidate_idx]
        )
        seen[candidate_idx] = True
        active_beams = np.sort(np.hstack([beams[active], new_entries]))[:, :width]
        best_idx = np.arange(len(active_beams)), (active_beams & 1).argmin(axis=1)
        best_entries = active_beams[best_idx]
        active_beams[best_idx] |= 1
        beams[active] = active_beams
        active = active[best_entries & 1 == 0]
        nodes = _decode_nodes(best_entries[best_entries & 1 == 0])
        candidates = edges[nodes]
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = nodes
    return _decode_nodes(beams), np.column_stack(expanded)


def beam_search(
    points, edges, entry_points, queries, width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice of `queries` and the `width` nearest nodes found per query."""
    for start in range(0, len(queries), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        yield batch, _search_batch(points, edges, entry_points, queries[batch], width)[
            0
        ]


def robust_prune(
    points, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
):
    """Select each node's neighbours from its row of distinct candidates.

    Each step selects the nearest eligible candidate, which occludes candidates closer to it than
    to the node. Once all are selected or occluded, the relaxation factor readmits those that are
    only marginally occluded.
    """
    diffs = points[candidates] - points[nodes, None]
    distances = np.einsum("ijk,ijk->ij", diffs, diffs)
    rows = np.arange(len(nodes))
    available = candidates != NO_NODE
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    selected = np.full((len(nodes), settings.degree), NO_NODE)
    pairwise_dist = (
        distances[:, :, None]
        + distances[:, None]
        - 2 * diffs @ diffs.transpose(0, 2, 1)
    )
    for slot in range(settings.degree):
        strict = available & (dist_to_selected > distances)
        relaxed = available & (settings.relaxation**2 * dist_to_selected > distances)
        eligible = np.where(strict.any(axis=1, keepdims=True), strict, relaxed)
        nearest = np.where(eligible, distances, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        available[rows, nearest] = False
        np.minimum(dist_to_selected, pairwise_dist[rows, nearest], out=dist_to_selected)
    return selected


def _prune_rows(
    points, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = nodes[start : start + _BATCH_SIZE]
        neighbours = robust_prune(points, batch, edges[batch], settings)
        edges[batch] = NO_NODE
        edges[batch, : settings.degree] = neighbours


def _add_reverse_edges(
    points, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add a reverse edge for each outgoing edge of `nodes`, pruning adjacency rows on overflow."""
    rows, columns = np.nonzero(edges[nodes] != NO_NODE)
    order = np.argsort(edges[nodes[rows], columns], kind="stable")
    sources = edges[nodes[rows], columns][order]
    targets = nodes[rows][order]
    while len(sources):
        slots = (edges[sources] != NO_NODE).sum(axis=1) + concat_ranges(
            0, runs(sources)[1]
        )
        fits = slots < edges.shape[1]
        edges[sources[fits], slots[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        _prune_rows(points, edges, np.unique(sources), settings)


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return the entry points, extended as needed to make every node reachable."""
    reached = np.append(np.zeros(len(edges), bool), True)
    frontier = entry_points
    while len(frontier):
        reached[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~reached[frontier]]
        if not len(frontier):
            frontier = np.flatnonzero(~reached)[:1]
            entry_points = np.append(entry_points, frontier)
    return entry_points


def build_graph(
    points: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph and return its adjacency lists and entry points.

    `points` must be distinct float32 vectors in random order.
    """
    edges = np.full((len(points), 2 * settings.degree), NO_NODE)
    entry_points = np.arange(min(settings.entries, len(points)))
    inserted = 1
    while inserted < len(points):
        # Points in the same batch cannot link to each other, so keep batches small relative to the graph.
        nodes = np.arange(
            inserted, min(inserted + min(inserted // 4 + 1, _BATCH_SIZE), len(points))
        )
        _, visited = _search_batch(
            points, edges, entry_points[:inserted], points[nodes], settings.build_width
        )
        edges[nodes, : settings.degree] = robust_prune(points, nodes, visited, settings)
        _add_reverse_edges(points, edges, nodes, settings)
        inserted += len(nodes)
    _prune_rows(
        points, edges, np.flatnonzero(edges[:, settings.degree] != NO_NODE), settings
    )
    edges = edges[:, : settings.degree]
    return edges, _ensure_reachability(edges, entry_points)

"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter
from itertools import combinations, groupby


def ascii_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())


def min_edit_distance(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = column[-1], 0
    for end, symbol in enumerate(text, 1):
        prev, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev[i] + (pattern_symbol != symbol),
                    prev[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def connected_components(edges) -> dict[int, int]:
    components = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def near_duplicate_classes(
    texts: dict[int, str], threshold=0.8
) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and degree in the Jaccard similarity graph."""
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, text in texts.items()
        if (words := ascii_words(text))
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    ]
    components = connected_components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (components.get(doc_id, doc_id), degrees[doc_id]) for doc_id in texts
    }


def remove_repeated_spans(
    texts: dict[int, str], window_size: int
) -> dict[int, tuple[bytes, list]]:
    """Return each document's remaining bytes and the (start, end) offsets of its removed spans."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}

    def iter_windows(data: bytes):
        return (data[i : i + window_size] for i in range(len(data) - window_size + 1))

    counts = Counter(
        window for data in encoded.values() for window in iter_windows(data)
    )
    result = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for offset, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                mask[offset : offset + window_size] = b"\1" * window_size
        spans = [
            list(span)
            for key, span in groupby(range(len(data)), mask.__getitem__)
            if key
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        result[doc_id] = remaining, [(span[0], span[-1] + 1) for span in spans]
    return result


def sequence_fills(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence lengths after bin packing: pair large items, then best fit the rest."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_items:
        bin_loads.append(large_items.pop())
        if candidates := [
            length for length in large_items if bin_loads[-1] + length <= capacity
        ]:
            bin_loads[-1] += candidates[-1]
            large_items.remove(candidates[-1])
    for length in sorted(
        (size for size in lengths if 3 * size <= capacity), reverse=True
    ):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)

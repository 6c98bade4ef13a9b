"""Brute-force reference implementations used to verify the production operators."""

import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from math import isfinite, sqrt


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def find_connected_components(nodes, edges):
    adjacency, component_ids = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def shingle_set(text, shingle_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_words]) for start in starts}


def cluster_by_jaccard(texts, shingle_words, threshold):
    """Map each id in ``texts`` to its shingle count and its connected component's smallest id."""
    exact_threshold = Fraction(str(threshold))
    shingles = {
        doc_id: shingle_set(text, shingle_words) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        min_size, max_size = sorted([len(left), len(right)])
        return min_size > 0.99 * threshold * max_size and len(
            left & right
        ) >= exact_threshold * len(left | right)

    component_ids = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def repeats(texts, min_bytes):
    """Return each text's maximal spans covered by duplicate substrings, and its remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_bytes]
        for data in encoded_texts
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded_texts:
        covered = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                covered[start : start + min_bytes] = [True] * min_bytes
        runs = groupby(range(len(data)), covered.__getitem__)
        spans = [
            (run[0], run[-1] + 1)
            for run in (list(run) for is_duplicate, run in runs if is_duplicate)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, covered)
                    if not is_duplicate
                ),
            )
        )
    return results


def is_valid_vector(vector):
    return (
        bool(vector)
        and all(x is not None and isfinite(x) for x in vector)
        and any(vector)
    )


def inner_product(left, right):
    total = 0.0
    for x, y in zip(left, right, strict=True):
        total += x * y
    return total


def nearest(vectors, query_id, k):
    query = vectors[query_id]
    scored = [
        (-inner_product(query, v), vec_id)
        for vec_id, v in vectors.items()
        if vec_id != query_id
    ]
    return [(vec_id, -neg_score) for neg_score, vec_id in sorted(scored)[:k]]


def cluster_by_cosine(rows, threshold):
    """Map each id in ``(id, vector, label)`` rows to its degree and its component's smallest id."""
    valid_rows = [
        (vec_id, vector, (label, len(vector)), sqrt(inner_product(vector, vector)))
        for vec_id, vector, label in rows
        if label is not None and is_valid_vector(vector)
    ]
    edges = [
        (a, b)
        for (a, u, a_block_key, u_norm), (b, v, b_block_key, v_norm) in combinations(
            valid_rows, 2
        )
        if a_block_key == b_block_key
        and inner_product(u, v) / (u_norm * v_norm) >= threshold
    ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    component_ids = find_connected_components([row[0] for row in rows], edges)
    return {
        vec_id: (degrees[vec_id], component_id)
        for vec_id, component_id in component_ids.items()
    }


def find_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = combinations(range(len(scores) + 1), 2)
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    before = find_maximal_segments(scores[:start], offset)
    after = find_maximal_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, total), *after]

"""Prefix signatures made of token combinations, after Wang et al., "Local Similarity Search for Unstructured Text".

Tokens are sorted by ascending document frequency and split into frequency classes. A rare token is its own signature.
Frequent tokens would generate too many candidate pairs that way, so they are hash-partitioned into groups and indexed
as all pairs or triples within a group. Two sets that share no signature have fewer than ``k`` common tokens in each
group of ``k``-combinations, so every additional token in that group implies a mismatch. The prefix is extended until it
implies more mismatches than the similarity threshold allows. Similar sets therefore always share a signature.
"""

import math
from fractions import Fraction

import numpy as np

from tickloom.llm.common.runs import run_length_encode, run_ids, positions_in_run
from tickloom.llm.common.words import extend_hashes

# Minimum document frequencies for a token to be indexed in pairs and in triples, respectively.
_CLASS_BOUNDS = (8, 512)
_MAX_SIGNATURE_WIDTH = len(_CLASS_BOUNDS) + 1


def compute_prefix_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, set_size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix signatures of a set of ``set_size`` tokens and an overlap upper bound for each.

    ``tokens`` holds only the tokens that also occur in other documents, in frequency order. A signature's bound is the
    maximum overlap with any set for which it is the first shared signature.

    Larger sets need more groups. Two sets are matched using the grouping of the smaller set's tier (the bit length of
    its size), so a set is indexed in every tier that could contain a match of equal or smaller size.
    """
    min_candidate_size = math.ceil(threshold * set_size)
    tier_results = [
        _compute_tier_signatures(
            tokens,
            frequencies,
            tier,
            _min_overlap(set_size, tier, threshold),
            threshold,
        )
        for tier in range(min_candidate_size.bit_length(), set_size.bit_length() + 1)
    ]
    signatures, overlap_bounds = zip(*tier_results)
    return np.concatenate(signatures), np.concatenate(overlap_bounds)


def _min_overlap(set_size: int, tier: int, threshold: Fraction) -> int:
    min_candidate_size = max(threshold * set_size, 1 << tier - 1)
    return math.ceil(threshold / (1 + threshold) * (set_size + min_candidate_size))


def _group_count(tier: int, threshold: Fraction) -> int:
    """Return about one group per allowed mismatch, capped so the minimum overlap guarantees a shared signature."""
    min_size = 1 << tier - 1
    return min(
        math.ceil((1 - threshold) * min_size),
        (math.ceil(threshold * min_size) - 1) // sum(range(_MAX_SIGNATURE_WIDTH)),
    )


def _compute_tier_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    tier: int,
    min_overlap: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    num_groups = _group_count(tier, threshold)
    max_prefix_length = max(
        len(tokens) - min_overlap + 1 + num_groups * sum(range(_MAX_SIGNATURE_WIDTH)), 0
    )
    max_overlap = len(tokens)
    tokens = tokens[:max_prefix_length]
    # Very small sets cannot fill a group, so they use only single-token signatures.
    widths = 1 + np.searchsorted(
        _CLASS_BOUNDS if num_groups else (),
        frequencies[:max_prefix_length],
        side="right",
    )
    group_ids = (tokens % max(num_groups, 1)).astype(
        np.int64
    ) * _MAX_SIGNATURE_WIDTH + widths
    order = np.argsort(group_ids, kind="stable")
    tokens = tokens[order]
    widths = widths[order]
    group_ranks = positions_in_run(run_length_encode(group_ids[order])[1])

    completes_signature = np.empty(len(order), np.int64)
    completes_signature[order] = group_ranks >= widths - 1
    overlap_bounds = (
        max_overlap - np.cumsum(completes_signature) + completes_signature
    )[order]

    signatures, end_indices = [], []
    for width in range(1, _MAX_SIGNATURE_WIDTH + 1):
        last = first = np.flatnonzero(
            (widths == width) & (overlap_bounds >= min_overlap)
        )
        hashes = tokens[last] + np.uint64(tier)
        for _ in range(width - 1 if len(last) else 0):
            parent_indices = run_ids(group_ranks[first])
            first = first[parent_indices] - 1 - positions_in_run(group_ranks[first])
            last = last[parent_indices]
            hashes = extend_hashes(hashes[parent_indices], tokens[first])
        signatures.append(hashes)
        end_indices.append(last)
    return np.concatenate(signatures), overlap_bounds[np.concatenate(end_indices)]

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_edge_case_rows,
    reference_words,
    generate_text,
    create_texts_df,
)
from tests.support.comparing import assert_rows_equal
from tickloom.llm import jaccard
from tickloom.llm.jaccard import (
    SimilaritySettings,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tickloom.llm.signatures import compute_prefix_signatures


def shingles(text: str | None, width: int) -> frozenset:
    words = reference_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_similarity(left: frozenset, right: frozenset) -> Fraction:
    overlap = len(left & right)
    return Fraction(overlap, len(left) + len(right) - overlap or 1)


def reference_groups(
    rows: list[tuple], similarity: SimilaritySettings
) -> list[list[tuple]]:
    groups = []
    for doc_id, text in rows:
        doc_shingles = shingles(text, similarity.shingle_words)
        matches = [
            any(
                jaccard_similarity(doc_shingles, other) >= similarity.ratio
                for _, other in group
            )
            for group in groups
        ]
        merged = [
            (doc_id, doc_shingles),
            *itertools.chain(*itertools.compress(groups, matches)),
        ]
        groups = [group for group, is_match in zip(groups, matches) if not is_match] + [
            merged
        ]
    return groups


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate randomly edited copies of texts with a shared footer, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + length, length).split()
        for length in (1, 6, 14, 25, 55, 62, 120, 250)
    ]
    for _ in range(240):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            position = rng.choice([0, rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "abcdef", k=rng.randint(0, 2)
            )
        texts.append(words)
    ids = rng.sample(range(1000, 9000), len(texts))
    return [
        (doc_id, " ".join([*words, "all rights are kept by the site"]))
        for doc_id, words in zip(ids, texts)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300),
    st.sampled_from(["0.3", "0.5", "0.8", "0.85", "1"]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    overlap, threshold, seed
):
    threshold, rng = Fraction(threshold), np.random.default_rng(seed)
    union_size = int(overlap / threshold)
    tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
    frequencies = np.sort(
        rng.choice([2, 9, 1000], union_size, p=rng.dirichlet([0.5] * 3))
    )
    membership = np.append(
        rng.choice([1, 2], union_size - overlap, p=rng.dirichlet([0.3] * 2)),
        np.zeros(overlap),
    )
    membership = membership if seed % 2 else rng.permutation(membership)
    left_bounds, right_bounds = (
        dict(
            zip(
                *compute_prefix_signatures(
                    tokens[mask], frequencies[mask], int(mask.sum()), threshold
                )
            )
        )
        for mask in (membership != 1, membership != 2)
    )
    assert any(
        min(bound, right_bounds.get(signature, 0)) >= overlap
        for signature, bound in left_bounds.items()
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(4, 0.85), SimilaritySettings(2, 0.6)],
)
def test_groups_match_brute_force_reference(spark, small_blocks, similarity):
    rows = (
        make_edge_case_rows()
        + generate_near_duplicates(similarity.shingle_words)
        + [(None, "one two"), (None, None)]
    )
    documents = create_texts_df(
        spark, rows, "row", "node", "group", "component_id", "block"
    )
    actual = find_near_duplicate_groups(
        documents, similarity, carry=("node",)
    ).collect()
    expected = reference_groups(rows, similarity)
    min_ids = [
        min((doc_id for doc_id, _ in group if doc_id is not None), default=None)
        for group in expected
    ]
    members = [
        (doc_id, "clash", len(doc_shingles), min_id)
        for group, min_id in zip(expected, min_ids)
        for doc_id, doc_shingles in group
    ]
    assert Counter(row[:4] for row in actual) == Counter(members)
    assert Counter(row.doc_id for row in actual if row.is_first) == Counter(min_ids)


def test_similar_pairs_match_brute_force_reference(spark):
    rows = sorted(generate_near_duplicates(7))
    canonical_ids = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    pairs_df, members_df = find_similar_pairs(create_texts_df(spark, rows))
    all_pairs = (
        (canonical_ids[a], canonical_ids[b], jaccard_similarity(a, b))
        for a, b in itertools.permutations(canonical_ids, 2)
    )
    assert_rows_equal(
        pairs_df,
        [
            (a, b, float(score))
            for a, b, score in all_pairs
            if a < b and score >= Fraction(4, 5)
        ],
    )
    assert_rows_equal(
        members_df,
        [(doc_id, canonical_ids[shingles(text, 5)]) for doc_id, text in rows],
    )


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(spark, monkeypatch):
    words = generate_text(5, 200).split()
    pair_counts = []
    original_verify = jaccard._SimilarityJoinIndex.verified
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(1500)
    ]
    monkeypatch.setattr(
        jaccard._SimilarityJoinIndex,
        "verified",
        lambda index, pairs: pair_counts.append(pairs.count())
        or original_verify(index, pairs),
    )
    assert {
        row.component_id
        for row in find_near_duplicate_groups(create_texts_df(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 10 * len(rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_texts_df(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)

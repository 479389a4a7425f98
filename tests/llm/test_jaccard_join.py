"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, split_words
from wattmill.llm import jaccard_join
from wattmill.llm.components import connected_components
from wattmill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from wattmill.llm.minhash import choose_banding


def grams(text):
    words = [word.lower() for word in split_words(text)]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def corpus():
    base_text = generate_text(200, 1)
    long_text = generate_text(20_000, 2)
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        *(apply_random_edits(base_text, n % 5, n) for n in range(120)),
        *(generate_text(100, n) for n in range(10, 40)),
        *(f"{generate_text(120, 3)} {generate_text(60, n)}" for n in range(50, 70)),
        *(" ".join(unique_words[offset : offset + 100]) for offset in range(0, 100, 9)),
        *(" ".join(f"v{n}" for n in range(length)) for length in (83, 84, 104)),
        *(
            long_text,
            apply_random_edits(long_text, 100, 1),
            base_text.upper().replace(" ", "\t"),
        ),
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts)]


def compare_all_pairs(rows):
    """Compute each row's cluster ID, degree in the similarity graph and cluster members by brute force."""
    shingles = [grams(text) for _, text in rows]
    degrees = Counter()
    clusters = [{n} for n in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        intersection_size = len(shingles[a] & shingles[b])
        if 5 * intersection_size >= 4 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            degrees.update([a, b])
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return cluster_ids, degrees, clusters


def test_clusters_and_link_counts_match_brute_force_across_tiles(documents):
    rows = corpus()
    cluster_ids, degrees, clusters = compare_all_pairs(rows)
    actual = collect_rows(
        cluster_similar_documents(
            documents(rows), SimilarityConfig(tile_nodes=16)
        ).drop("row_key")
    )
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (row[0], cluster_ids[n], degrees[n], len(clusters[n]))
            for n, row in enumerate(rows)
        ],
    )
    representative_ids = [
        cluster_ids[n] for n, cluster in enumerate(clusters) if n == min(cluster)
    ]
    assert Counter(row[0] for row in actual if row[4]) == Counter(representative_ids)


def test_clusters_match_brute_force_without_link_counts(documents):
    words = [f"u{n}" for n in range(260)]
    left, bridge, right, disconnected = (
        " ".join(words[offset : offset + 200]) for offset in (0, 14, 28, 58)
    )
    near_duplicates = [
        apply_random_edits(base, 1, n)
        for base in (left, right, disconnected)
        for n in range(40)
    ]
    rows = [*corpus(), *enumerate([*near_duplicates, bridge], 5_000)]
    cluster_ids, _, clusters = compare_all_pairs(rows)
    assert (len(clusters[-1]), len(clusters[-2])) == (81, 40)

    clusters_df = cluster_similar_documents(
        documents(rows), SimilarityConfig(tile_nodes=16), count_links=False
    )
    expected = [
        (row[0], cluster_ids[n], len(clusters[n])) for n, row in enumerate(rows)
    ]
    assert_same_rows(clusters_df.drop("kept", "row_key"), expected)


def test_deduplicating_large_cluster_has_bounded_shuffle_volume(documents, monkeypatch):
    original_with_sets = jaccard_join._with_sets
    row_counts = []

    def spy_with_sets(df, *args):
        row_counts.append(df.count())
        return original_with_sets(df, *args)

    monkeypatch.setattr(jaccard_join, "_with_sets", spy_with_sets)
    rows = [(n, apply_random_edits(generate_text(200, 1), 1, n)) for n in range(600)]
    assert collect_rows(
        drop_near_duplicates(documents(rows), SimilarityConfig(tile_nodes=16)).select(
            "doc_id"
        )
    ) == [(0,)]
    assert sum(row_counts) <= 3 * len(rows)


def test_returns_representative_pairs_and_membership(documents):
    rows = corpus()[len(EDGE_CASE_ROWS) :: 2]
    rep_ids = {grams(text): doc_id for doc_id, text in reversed(rows)}
    scored = (
        (*sorted([rep_ids[a], rep_ids[b]]), len(a & b) / len(a | b))
        for a, b in itertools.combinations(rep_ids, 2)
    )
    pairs_df, membership_df = find_similar_pairs(documents(rows))
    assert_same_rows(pairs_df, [pair for pair in scored if pair[2] >= 0.8])
    assert_same_rows(
        membership_df, [(doc_id, rep_ids[grams(text)]) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99999), (0.5, 0.99), (0.95, 0.9)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    banding = choose_banding(threshold, recall, 160)
    assert banding.bands * banding.rows <= 160
    assert (
        banding._replace(bands=banding.bands - 1).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 8)


def test_each_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(24).filter("id != 9").selectExpr("id AS node", "id + 1 AS other")
    )
    components = dict(collect_rows(connected_components(edges_df)))
    assert components == {
        node: components[0 if node <= 9 else 10] for node in range(25)
    }
    assert components[0] != components[10]

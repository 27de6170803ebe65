import math
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, landed, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, table_to_rows, create_df
from verdigrid.llm.components import connected_components
from verdigrid.llm.jaccard_join import find_near_duplicates
from verdigrid.llm.minhash import (
    JaccardSettings,
    compute_min_matches,
    compute_signatures,
)
from verdigrid.llm.queries import near_duplicate_classes


def brute_force_clusters(rows):
    """Compute ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` by comparing all pairs."""
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in tokenized
    ]

    def is_similar(left, right):
        overlap = len(left & right)
        return 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    adjacency = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    expected = []
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = neighbours
        while (
            expanded := component.union(*(adjacency[i] for i in component))
        ) != component:
            component = expanded
        ids = [rows[i][0] for i in component if rows[i][0] is not None]
        expected.append(
            (doc_id, min(ids, default=None), len(neighbours) - 1, len(component))
        )
    return expected


def numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_links_and_clusters_match_brute_force_with_split_buckets(spark, as_if_huge):
    rng = random.Random(1)
    original = generate_text(1, 120).split()
    texts = [" ".join(original)] * 12 + [" \n ".join(original).upper()]
    for variant in range(60):
        changed_positions = rng.sample(range(120), rng.randint(1, 3))
        words = (
            f"x{variant}" if i in changed_positions else word
            for i, word in enumerate(original)
        )
        texts.append(" ".join(words))
    chain = [numbered_words(1000 + 9 * step, 104) for step in range(12)]
    at_threshold = [numbered_words(0, 104), numbered_words(0, 84)]
    below_threshold = [numbered_words(500, 104), numbered_words(500, 83)]
    long_texts = [
        numbered_words(5000, 30_000),
        numbered_words(6000, 30_000),
        numbered_words(5000, 9000),
    ]
    texts += [
        *chain,
        *at_threshold,
        *below_threshold,
        *long_texts,
        "a b",
        "A  b",
        "a b c",
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text(2))]

    actual = find_near_duplicates(
        documents(spark, rows), JaccardSettings(block_texts=16)
    ).collect()
    assert_rows_equal([row[:4] for row in actual], brute_force_clusters(rows))
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_query_matches_brute_force(spark, tiny_data):
    rows = table_to_rows(landed(tiny_data, "documents").select(["doc_id", "text"]))
    assert_rows_equal(
        near_duplicate_classes(spark, tiny_data).drop("kept"),
        brute_force_clusters(rows),
    )


def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs_early():
    def probability_of_fewer_matches(threshold, num_hashes, similarity):
        terms = (
            math.comb(num_hashes, n)
            * similarity**n
            * (1 - similarity) ** (num_hashes - n)
            for n in range(threshold)
        )
        return sum(terms)

    min_matches = compute_min_matches(JaccardSettings())
    assert (
        sum(
            probability_of_fewer_matches(threshold, num_hashes, 0.8)
            for num_hashes, threshold in min_matches.items()
        )
        < 1e-6
    )
    assert probability_of_fewer_matches(min_matches[32], 32, 0.2) > 0.99
    assert probability_of_fewer_matches(min_matches[160], 160, 0.5) > 0.99


def test_signature_agreement_has_binomial_mean_and_std():
    texts = [
        numbered_words(200 * pair, count) for pair in range(1000) for count in (104, 84)
    ]
    signatures = compute_signatures(pa.array(texts), JaccardSettings())
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 160), rel=0.1)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(200, leaf) for leaf in range(100, 120)]
    actual = connected_components(create_df(spark, "high bigint, low bigint", edges))
    expected_star = [(node, 100) for node in (*range(100, 120), 200)]
    assert_rows_equal(actual, [(node, 0) for node in path] + expected_star)

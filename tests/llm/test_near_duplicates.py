"""Tests for near-duplicate clustering and connected components, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fareweather.llm import near_duplicates, queries
from fareweather.llm.components import connected_components
from fareweather.llm.minhash import MinHash
from fareweather.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_definition,
    documents,
    create_df,
    generate_random_words,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(texts, threshold_percent):
    shingles = {}
    for doc_id, text in texts:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (node, len(shingles[node]), root, node == root) for node, root in roots.items()
    ]


def generate_near_duplicate_texts():
    rng = random.Random(1)
    base_words = generate_random_words(120, 1)
    texts = []
    for i in range(150):
        words = list(base_words)
        for replacement in generate_random_words(rng.randrange(5), 100 + i):
            words[rng.randrange(len(words))] = replacement
        texts += [words, [*words, "end"]][: rng.randint(1, 2)]
    chain_words = generate_random_words(400, 2)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        generate_random_words(104, 3),
        generate_random_words(89, 3),
        generate_random_words(104, 4),
        generate_random_words(88, 4),
    ]
    texts += [["Few", "words"], ["few", "WORDS"], ["few", "words", "more"]]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("block_shingles", [20_000, 1_000_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    texts = generate_near_duplicate_texts()
    result_df = near_duplicate_classes(
        documents(spark, texts), MinHash(0.85), block_shingles
    )
    assert_same_rows(result_df, cluster_by_brute_force(texts, 85))


def test_skewed_buckets_skip_cross_block_comparisons(spark, monkeypatch):
    """Half the texts are near-duplicates. The rest share a template but are below the threshold."""
    duplicates = [[*generate_random_words(100, 1), f"copy{i}"] for i in range(400)]
    templated = [
        generate_random_words(100, 2) + generate_random_words(30, 10 + i)
        for i in range(400)
    ]
    original = near_duplicates._tiles_across_blocks
    tile_dfs = []

    def record_tiles(*args):
        tile_dfs.append(original(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_tiles_across_blocks", record_tiles)
    docs_df = documents(spark, enumerate(map(" ".join, duplicates + templated)))
    deduplicated_df = (
        near_duplicate_classes(docs_df, block_shingles=30_000)
        .filter("kept")
        .select("doc_id")
    )
    assert_same_rows(deduplicated_df, [(doc_id,) for doc_id in (0, *range(400, 800))])
    assert [df.count() for df in tile_dfs] == [0]


def test_query_matches_sql_definition(spark, medium_dir):
    assert_matches_sql_definition(spark, queries.near_duplicate_classes, medium_dir)


def test_clustering_handles_edge_cases(spark):
    result_df = near_duplicate_classes(
        documents(spark, [*EDGE_CASE_TEXTS, (8, None), (9, "The same row")])
    )
    singleton_shingle_counts = {1: 0, 2: 0, 3: 0, 4: 1, None: 2, 6: 1, 7: 3, 8: 0}
    expected = [
        (doc_id, count, doc_id, True)
        for doc_id, count in singleton_shingle_counts.items()
    ]
    assert_same_rows(
        result_df, [*expected, (5, 1, 5, True), (5, 1, 5, True), (9, 1, 5, False)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr("fareweather.frames.MAX_BROADCAST_ROWS", 0)
    docs_df = documents(
        spark, [(3, "a b"), (2, "A B"), (2, "A B"), (4, ""), (5, ""), (None, "a b")]
    )
    deduplicated_df = drop_near_duplicates(docs_df.select(*reversed(docs_df.columns)))
    assert deduplicated_df.columns == docs_df.columns[::-1]
    assert_same_rows(deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (None,)])


def test_clustering_handles_empty_input(spark):
    assert collect_rows(near_duplicate_classes(documents(spark, []))) == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 900))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_df(spark, [*edges * 2, (7, 7), (None, 1)], "x long, y long")
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_minhash_match_counts_follow_binomial_distribution():
    minhash = MinHash(0.85)
    texts = [
        " ".join(generate_random_words(size, seed))
        for seed in range(400)
        for size in (104, 89)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() / minhash.hashes == pytest.approx(0.85, abs=0.005)
    assert match_counts.std() == pytest.approx(
        np.sqrt(minhash.hashes * 0.85 * 0.15), rel=0.15
    )
    assert 0.6 * minhash.hashes < minhash.least_agreement() < match_counts.min()

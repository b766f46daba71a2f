"""Test that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import explode

from holdfast.llm import corpus, jobs, jobs_sql, signatures, tiles
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard import JaccardJoin
from holdfast.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    replace_random_words,
    generate_long_text,
    generate_text,
    extract_shingles,
)
from tests.support import assert_same_rows, run_sql


def reference_similar_pairs(sets, percent):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    }


def reference_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for i, j in edges:
        low, high = sorted((roots[i], roots[j]))
        roots = [low if root == high else root for root in roots]
    return roots


def generate_near_duplicate_texts():
    """Generate a near-duplicate cluster, an edit chain, short repetitive texts and edge cases."""
    rng = random.Random(3)
    template = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [replace_random_words(rng, template, rng.randrange(4)) for _ in range(120)]
    texts += [generate_text(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(80)]
    texts += [
        *chain,
        template.upper(),
        generate_long_text(),
        replace_random_words(rng, generate_long_text(), 50),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_always_share_a_signature(monkeypatch, percent):
    monkeypatch.setattr(signatures, "CLASS_LIMITS", (3, 12))
    rng, sets = random.Random(percent), []
    for size in (1, 2, 3, 5, 8, 15, 16, 33, 64, 130) * 3:
        base_tokens = rng.sample(range(600), size)
        for _ in range(rng.randrange(2, 15)):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randrange(size // 4 + 1)
            )
            sets.append(
                {*sampled_tokens, *rng.sample(range(900), rng.randrange(size // 8 + 1))}
            )
    doc_freq = Counter(token for tokens in sets for token in tokens)
    signature_sets = []
    for tokens in sets:
        shared = np.int64(
            sorted((doc_freq[t], t) for t in tokens if doc_freq[t] > 1)
        ).reshape(-1, 2)
        signature_sets.append(
            {*signatures.prefix_signatures(len(tokens), *shared.T[::-1], percent)}
        )
    similar_pairs = reference_similar_pairs(sets, percent)
    assert similar_pairs and all(
        signature_sets[i] & signature_sets[j] for i, j in similar_pairs
    )


@pytest.mark.parametrize(
    ("words", "percent", "crowded"), [(3, 90, False), (5, 80, True)]
)
def test_join_matches_brute_force_reference(
    spark, monkeypatch, words, percent, crowded
):
    if crowded:
        monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 8_000)
        monkeypatch.setattr(tiles, "CROWD_BLOCKS", 1)
        monkeypatch.setattr(tiles, "LANE_BLOCKS", 2)
        monkeypatch.setattr(signatures, "CLASS_LIMITS", (2, 20))
        monkeypatch.setattr(corpus, "DEFAULT_BROADCAST_KEYS", 0)
    texts = generate_near_duplicate_texts()
    sets = [extract_shingles(text, words) for text in texts]
    edges = reference_similar_pairs(sets, percent)
    roots = reference_connected_components(len(sets), edges)
    degrees = Counter(sum(edges, ()))
    join = JaccardJoin(make_documents_df(spark, texts), words, percent)
    assert [tuple(row.values()) for row in by_id(join.components())] == [
        (i, len(shingles), roots[i], degrees[i]) for i, shingles in enumerate(sets)
    ]
    assert [row["component_id"] for row in by_id(join.classes())] == roots
    set_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    assert [row["set_id"] for row in by_id(join.membership())] == set_ids
    assert sorted(join.pairs().collect()) == sorted(
        (i, j, len(sets[i] & sets[j]), len(sets[i] | sets[j]))
        for i, j in edges
        if (set_ids[i], set_ids[j]) == (i, j)
    )


def make_tiling(spark, signature_sets, homes):
    rows = [
        (key, 1, key % homes, list(sigs)) for key, sigs in enumerate(signature_sets)
    ]
    schema = "key long, weight long, home long, signatures array<long>"
    return tiles.Tiling(create_local_dataframe(spark, rows, schema))


def collect_candidate_pairs(assignments_df):
    """Return the key pairs that are assigned to paired blocks of a tile and share a signature."""
    rows = assignments_df.select(
        "key", "block", explode("partners"), "signatures"
    ).collect()
    entries_by_block_pair = {}
    for key, block, partner, sigs in rows:
        entries_by_block_pair.setdefault((block, partner), []).append((key, set(sigs)))
    return {
        (i, j)
        for (block, partner), entries in entries_by_block_pair.items()
        for i, left_sigs in entries
        for j, right_sigs in entries_by_block_pair.get((partner, block), [])
        if i < j and left_sigs & right_sigs
    }


def test_sets_sharing_a_signature_are_compared_unless_already_connected(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 5)
    monkeypatch.setattr(tiles, "LANE_BLOCKS", 4)
    rng = random.Random(5)
    signature_sets = [{rng.randrange(4), rng.randrange(4, 60)} for _ in range(200)]
    roots = [min(key, rng.choice([0, 0, 0, 0, 1, 1, key])) for key in range(200)]
    roots[1] = 1
    tiling = make_tiling(spark, signature_sets, 7)
    node_roots = [(k, r) for k, r in enumerate(roots) if k != r]
    opening_pairs = collect_candidate_pairs(tiling.opening())
    closing_pairs = collect_candidate_pairs(
        tiling.closing(
            create_local_dataframe(spark, node_roots, "node long, root long")
        )
    )
    candidates = {
        (i, j)
        for i, j in combinations(range(200), 2)
        if signature_sets[i] & signature_sets[j]
    }
    unconnected_pairs = {(i, j) for i, j in candidates if roots[i] != roots[j]}
    assert collect_candidate_pairs(tiling.complete()) == candidates
    assert (
        unconnected_pairs - opening_pairs
        and unconnected_pairs <= opening_pairs | closing_pairs
    )


def test_tile_assignments_scale_linearly_for_component_with_few_unconnected_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 20)
    size = 4000
    tiling = make_tiling(spark, [{1, 2, 3}] * size, homes=3)
    node_roots = [(key, 0) for key in range(1, size) if key % 400]
    closing_df = tiling.closing(
        create_local_dataframe(spark, node_roots, "node long, root long")
    )
    assert tiling.opening().count() + closing_df.count() < 5 * size
    assert tiling.complete().select(explode("partners")).count() > 150 * size


def test_connected_component_is_joined_on_signature_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 20)
    dataframe_cls = type(spark.range(0))
    join_keys = []
    original_join = dataframe_cls.join

    def spy_join(left, right, on, how=None):
        join_keys.append(str(on))
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    tiling = make_tiling(spark, [{1, 2, 3}] * 400, homes=1)
    assert {
        key for pair in collect_candidate_pairs(tiling.opening()) for key in pair
    } == set(range(400))
    node_roots = [(key, 0) for key in range(1, 400)]
    assert (
        tiling.closing(
            create_local_dataframe(spark, node_roots, "node long, root long")
        )
        is None
    )
    assert join_keys.count("signature") == 1


@pytest.mark.parametrize("strays", [0, 3])
def test_closing_join_size_scales_with_sets_not_signatures(spark, monkeypatch, strays):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 20)
    size = 400
    dataframe_cls = type(spark.range(0))
    join_row_counts = []
    tiling = make_tiling(spark, [range(30)] * size, homes=1)
    original_join = dataframe_cls.join
    tiling.opening()

    def spy_join(left, right, on, how=None):
        joined_df = original_join(left, right, on, how)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    node_roots = [(key, 0) for key in range(1, size - strays)]
    assignments_df = tiling.closing(
        create_local_dataframe(spark, node_roots, "node long, root long")
    )
    assert max(join_row_counts) < 2 * size
    unconnected_pairs = {
        pair for pair in combinations(range(size), 2) if pair[1] >= size - strays
    }
    assert (
        unconnected_pairs <= collect_candidate_pairs(assignments_df)
        if strays
        else assignments_df is None
    )


def test_duplicate_rows_and_null_ids_are_treated_as_separate_documents(spark):
    texts = ["a b", "a b", "c d", "c d", "e", None]
    ids = [7, 7, 7, None, None, 9]
    documents_df = make_documents_df(spark, texts, ids=ids)
    deduplicated_df = JaccardJoin(documents_df).first_of_each_component()
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in by_id(deduplicated_df)
    ) == Counter([(7, "a b"), (7, "c d"), (9, None), (None, "e")])


def test_empty_input_has_no_components(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert by_id(join.components()) == by_id(join.classes()) == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges += [(999, leaf) for leaf in range(300, 400)]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "high long, low long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, jobs_sql.JACCARD_COMPONENTS)
    assert_same_rows(jobs.jaccard_components(spark, medium_data), expected)

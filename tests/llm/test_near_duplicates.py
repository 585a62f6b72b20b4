"""Tests that near-duplicate clusters of texts and vectors match a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from barforge.llm import queries
from barforge.llm.embeddings import (
    Tile,
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from barforge.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from barforge.llm.tiles import find_connected_components
from tests.comparing import assert_same_rows, read_input_records
from tests.llm.corpus import collect_by_id, documents, smallest_reachable

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_clusters(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return smallest_reachable(fingerprints, edges)


def test_simhash_clusters_match_brute_force(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_input_records(corpus_dir, "documents")
    }
    clusters = reference_simhash_clusters(fingerprints, 2)
    assert clusters[9001] == clusters[9002] == 9000
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": clusters[doc_id],
        }
        for doc_id in fingerprints
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(("distance", "tile_rows"), [(2, 37), (3, 10_000), (0, 100)])
def test_simhash_index_misses_no_edges_in_dense_clusters(spark, distance, tile_rows):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(40)]]
    values = [
        rng.choice(centres[: rng.choice([3, 42])])
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(1500)
    ]
    fingerprints = dict(enumerate(np.array(values, np.uint64).view(np.int64).tolist()))
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id bigint, fingerprint bigint"
    )
    assert collect_by_id(
        group_fingerprints(fingerprints_df, distance, tile_rows), "component_id"
    ) == reference_simhash_clusters(fingerprints, distance)


def test_connected_components_merge_edges_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 60)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i % 20]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint"), links_per_task=15
    )
    expected = {
        node: root
        for node, root in smallest_reachable(nodes, edges).items()
        if node != root
    }
    assert collect_by_id(components_df, "root", "node") == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = " ".join(f"w{i}" for i in range(5000))
    texts = [
        long_text + " more",
        long_text.upper(),
        "alone here",
        "alone here",
        None,
        "",
        "no id",
        "no id",
    ]
    docs = documents(spark, texts, [2, 1, 3, 3, 4, 5, None, None])
    assert Counter(
        find_near_duplicates(docs).select("doc_id", "component_id").collect()
    ) == {
        (1, 1): 1,
        (2, 1): 1,
        (3, 3): 2,
        (4, 4): 1,
        (5, 4): 1,
        (None, None): 2,
    }
    assert Counter(row.doc_id for row in drop_near_duplicates(docs).collect()) == {
        1: 1,
        3: 1,
        4: 1,
        None: 1,
    }


def reference_vector_clusters(rows):
    valid_vectors = {
        vec_id: (np.array(vector) / np.abs(vector).max(), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, (x, x_label)), (b, (y, y_label)) in combinations(
            valid_vectors.items(), 2
        )
        if (x_label, len(x)) == (y_label, len(y))
        and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    clusters = smallest_reachable(valid_vectors, edges)
    return [
        {
            "vec_id": vec_id,
            "n_links": degrees[vec_id],
            "component_id": clusters.get(vec_id, vec_id),
        }
        for vec_id, *_ in rows
    ]


@pytest.mark.parametrize("tile_rows", [23, 4096])
def test_vector_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(25, 40)) * np.linspace(3, 0.3, 40)
    vectors = (
        centres[rng.integers(25, size=600)] + rng.normal(0, 0.27, (600, 40))
    ).tolist()
    base_vector = vectors[0]
    nan = float("nan")
    infinity = float("inf")
    edge_cases = [
        None,
        [],
        *[[0.0] * 40, base_vector[:3]] * 2,
        *[[invalid_value, *base_vector[1:]] for invalid_value in (None, nan, infinity)],
    ]
    scaled = [
        [value * factor for value in base_vector]
        for factor in (1e200, 1e-200, -1.0, *[1.0] * 60)
    ]
    rows = [
        (vec_id, vector, vec_id % 2 if vec_id < 600 else 0)
        for vec_id, vector in enumerate(vectors + edge_cases + scaled)
    ]
    rows += [
        rows[0],
        (1000, base_vector, None),
        (1001, base_vector, None),
        (None, base_vector, 0),
    ]
    expected = reference_vector_clusters(rows)
    assert 60 < len({row["component_id"] for row in expected}) < 500
    assert_same_rows(
        find_near_duplicate_vectors(
            spark.createDataFrame(rows, VECTORS_SCHEMA), tile_rows=tile_rows
        ),
        expected,
    )


def test_principal_axes_prune_distant_vector_pairs(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 64)) * np.linspace(0.1, 3, 64)
    vectors[150] = vectors[7] * 2
    axes = compute_principal_axes(
        spark.createDataFrame(
            [(0, vector, 0) for vector in vectors.tolist()], VECTORS_SCHEMA
        ),
        64,
    )
    tile = Tile(vectors, axes)
    assert np.all(np.diff(tile.coordinates.var(axis=0)) <= 1e-12)
    assert [
        list(indices)
        for indices in tile.survivors(np.arange(100), np.arange(100, 200), 0.98)
    ] == [[7], [150]]


def test_keeps_all_vectors_without_duplicates(spark, corpus_dir):
    assert set(
        queries.embedding_groups(spark, corpus_dir).select("n_links", "kept").collect()
    ) == {(0, True)}
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).count()
        == 0
    )

import math
from collections import Counter

import numpy as np

from faultsieve.llm import embedding_dedup, queries
from tests.llm.corpus import bag, compute_reference_components, table, write_table


def make_vector_at_cosine(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_near_duplicate_vectors():
    """Generate singletons, pairs on both sides of the threshold, tight and loose clusters, a chain, and exact duplicates."""
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(900, 24)))
    vectors += [
        3 * make_vector_at_cosine(vectors[i], 0.9301 if i % 2 else 0.9299, rng)
        for i in range(120)
    ]
    vectors += [make_vector_at_cosine(vectors[200], 0.995, rng) for _ in range(150)]
    vectors += [
        make_vector_at_cosine(vectors[201], rng.uniform(0.955, 0.999), rng)
        for _ in range(150)
    ]
    for _ in range(12):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.95, rng))
    vectors += [vectors[-1]] * 70 + [vectors[202]] * 2
    rows = [(3 * i, vector, 0) for i, vector in enumerate(vectors)]
    rows += [(3 * i + 1, vectors[i], 1) for i in range(0, len(vectors), 9)]
    return [
        (vec_id, vector.astype(np.float32).tolist(), label)
        for vec_id, vector, label in rows
    ]


def make_clustered_vectors(count):
    """Generate vectors, a third in one cluster with pairwise cosine near 0.85. Some of those have a neighbour at 0.935."""
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    vectors = [
        make_vector_at_cosine(centre, math.sqrt(0.85), rng) for _ in range(count // 3)
    ]
    unit = centre / np.linalg.norm(centre)
    for vector in vectors[: count // 30]:
        residual = vector - (vector @ unit) * unit
        residual_cosine = (0.935 - 0.85) / 0.15
        orthogonal = np.linalg.qr(np.c_[unit, vector, rng.normal(size=64)]).Q[:, 2]
        vectors.append(
            vector
            - residual
            + residual_cosine * residual
            + math.sqrt(0.15 * (1 - residual_cosine**2)) * orthogonal
        )
    vectors += list(rng.normal(size=(count - len(vectors), 64)))
    return [
        (i, vector.astype(np.float32).tolist(), 0) for i, vector in enumerate(vectors)
    ]


def deduplicate_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = compute_reference_components(ids, ids[np.argwhere(adjacency)])
    degrees = zip(ids, adjacency.sum(axis=1) - 1, strict=True)
    return {
        vec_id: (degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in degrees
    }


def test_small_windows_and_tiles_match_brute_force(spark, setting, tmp_path):
    setting("spark.faultsieve.broadcastRows", 2)
    rows = make_near_duplicate_vectors()
    results = embedding_dedup.find_embedding_duplicates(
        table(spark, tmp_path, rows, "embeddings"), window=16, tile=50
    ).collect()
    assert len(results) == len(rows)
    assert {row.vec_id: row[1:] for row in results} == deduplicate_brute_force(rows)


def test_finds_isolated_pairs_in_cluster_much_larger_than_window(
    spark, setting, tmp_path
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_clustered_vectors(3000)
    results = embedding_dedup.find_embedding_duplicates(
        table(spark, tmp_path, rows, "embeddings"), window=16, tile=200
    ).collect()
    assert {row.vec_id: row[1:] for row in results} == deduplicate_brute_force(rows)


def test_candidates_are_limited_to_near_neighbours_and_range_boundaries(
    spark, setting, tmp_path
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(1)
    window = 8
    num_ranges = 4
    vectors = list(rng.normal(size=(900, 64)))
    vectors += [make_vector_at_cosine(vector, 0.995, rng) for vector in vectors[:100]]
    embeddings_df = table(
        spark,
        tmp_path,
        [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)],
        "embeddings",
    )
    distinct_df = embeddings_df.selectExpr(
        "vec_id id", "0L group", "named_struct('high', vec_id) key", "embedding vector"
    )
    candidate_ids = {
        row.id
        for row in embedding_dedup.suspect_ids(
            distinct_df, range(8), 0.93, window, seed=0
        ).collect()
    }
    paired_ids = {*range(100), *range(900, 1000)}
    assert paired_ids < candidate_ids
    assert len(candidate_ids - paired_ids) <= 2 * window * num_ranges


def test_hamming_prefilter_accepts_threshold_pairs_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(2)
    bits = embedding_dedup.SIGNATURE_BITS
    for threshold in (0.9, 0.93, 0.99):
        similar_distances, unrelated_distances = (
            rng.binomial(bits, math.acos(cosine) / math.pi, 10**4)
            for cosine in (threshold, 0)
        )
        assert (
            similar_distances.max()
            <= embedding_dedup.max_hamming_distance(threshold)
            < unrelated_distances.min()
        )


def test_invalid_vectors_have_no_matches(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (200, [1.0, 1.0], None),
            (201, [1.0, 1.0], None),
            (202, [1.0, 1.0], 2),
            (203, [1.0, 1.0, 0.0], 1),
        ],
        *[(204, [-1.0, -1.0], 1), (None, [1.0, 1.0], 1)],
    ]
    singletons = Counter((vec_id, 0, vec_id, True) for vec_id, _, _ in rows)
    rows += [
        (3, [1e38, 1e38], 1),
        (2, [1e-40, 1e-40], 1),
        (4, [1.0, 1.1], 1),
        (4, [1.0, 1.1], 1),
    ]
    result_df = queries.embedding_near_duplicates(
        spark, write_table(tmp_path, rows, "embeddings")
    )
    assert bag(result_df) == singletons + Counter(
        {(2, 3, 2, True): 1, (3, 3, 2, False): 1, (4, 3, 2, False): 2}
    )


def test_num_passes_grows_with_largest_label_group():
    assert [
        embedding_dedup.estimate_num_passes(num_vectors)
        for num_vectors in (0, 257, 5000, 10**6)
    ] == [1, 1, 8, 29]


def test_empty_table_returns_no_groups(spark, empty_corpus):
    assert queries.embedding_near_duplicates(spark, empty_corpus).collect() == []

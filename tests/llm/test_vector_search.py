import math

import numpy as np
import pytest

from skyledger.llm import dimension_scan, vector_search
from skyledger.llm.dimension_scan import Vectors, scan
from skyledger.llm.vector_index import Space, build_index
from skyledger.llm.vector_search import search
from skyledger.operators import skew
from tests.llm.building import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(num_vectors, spread):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 64))
    return (
        centroids[rng.integers(20, size=num_vectors)]
        + rng.normal(0, spread, (num_vectors, 64))
    ).astype("f4")


def exact_neighbours(vectors, query_id):
    distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
    return {
        int(i): distances[i]
        for i in np.argsort(distances, kind="stable")
        if i != query_id
    }


def collect_ranked_results(result_df):
    neighbours_by_query = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize(("caution", "most_read"), [(2.1, 0.4), (math.inf, 1)])
def test_scan_finds_nearest_neighbours_without_reading_all_dimensions(
    caution, most_read
):
    vectors = make_clustered_vectors(3_000, 0.5)
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    space = Space(np.zeros((1, 64)), rotation, 16)
    candidates, queries = (
        Vectors(np.arange(n), vectors[:n], space.blocks(vectors[:n]))
        for n in (3_000, 30)
    )
    matches, dimensions_read = scan(
        queries, candidates, 10, np.full(30, np.inf), caution
    )
    assert dimensions_read < most_read * 30 * vectors.size
    for query_id in range(30):
        distances = exact_neighbours(vectors, query_id)
        assert list(matches.ids[matches.query_rows == query_id]) == list(distances)[:10]


@pytest.mark.parametrize("few_alive", [0, 0.1, 2])
def test_tight_clusters_far_from_origin_are_ranked_exactly(monkeypatch, few_alive):
    monkeypatch.setattr(dimension_scan, "_FEW_ALIVE", few_alive)
    monkeypatch.setattr(dimension_scan, "_NUMBERS_AT_ONCE", 500)
    vectors = make_clustered_vectors(1_000, 1e-5) * 1e6
    space = Space(np.zeros((1, 64)), np.eye(64), 24)
    candidates = Vectors(np.arange(1_000), vectors, space.blocks(vectors))
    matches, _ = scan(
        candidates.between(0, 20), candidates, 5, np.full(20, np.inf), math.inf
    )
    for query_id in range(20):
        expected = list(exact_neighbours(vectors, query_id))[:5]
        assert list(matches.ids[matches.query_rows == query_id]) == expected


@pytest.mark.parametrize("spread", [0.5, 50])
def test_recall_is_high_and_scores_are_exact(spark, spread):
    vectors = make_clustered_vectors(4_000, spread)
    embeddings_df = table(spark, list(enumerate(vectors)), SCHEMA)
    index = build_index(embeddings_df, sample_rows=1_000)
    assert index.list_sizes.sum() == len(vectors)
    neighbours_by_query = collect_ranked_results(
        search(index, embeddings_df.filter("vec_id % 10 = 0"))
    )
    hits = 0
    for query_id in range(0, len(vectors), 10):
        distances = exact_neighbours(vectors, query_id)
        ids, scores = zip(*neighbours_by_query[query_id])
        assert scores == pytest.approx(sorted(distances[i] for i in ids), rel=1e-12)
        assert len(set(ids)) == 10
        hits += len(set(ids) & set(list(distances)[:10]))
    assert hits >= 0.93 * 4_000


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_duplicate_vectors_are_split_across_segments_and_ties_break_by_lowest_id(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 4)
    vectors = make_clustered_vectors(600, 0.5)
    vectors[:300] = vectors[0]
    embeddings_df = table(spark, list(enumerate(vectors)), SCHEMA)
    index = build_index(embeddings_df, segment_rows=50)
    assert index.segments.selectExpr("max(size(ids))").first()[0] < 80
    neighbours_by_query = collect_ranked_results(
        search(index, embeddings_df.filter("vec_id % 25 = 0 AND vec_id < 300"), k=3)
    )
    expected = {
        query_id: [(i, 0.0) for i in range(4) if i != query_id][:3]
        for query_id in range(0, 300, 25)
    }
    assert neighbours_by_query == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, 3]),
        (2, [5, 0]),
        (3, [5, 3]),
        (4, [2.0**127, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])],
            SCHEMA,
        )
    )
    outlier_distance = 2.0**127
    assert collect_ranked_results(
        search(build_index(embeddings_df), embeddings_df, probes=1)
    ) == {
        1: [(2, 3), (2, 4), (3, 5), (4, outlier_distance)],
        2: [(1, 3), (3, 4), (4, outlier_distance)],
        3: [(2, 3), (2, 4), (1, 5), (4, outlier_distance)],
        4: [
            (1, outlier_distance),
            (2, outlier_distance),
            (2, outlier_distance),
            (3, outlier_distance),
        ],
    }


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], SCHEMA)
    assert search(build_index(empty_df), single_row_df).collect() == []
    assert search(build_index(single_row_df), empty_df).collect() == []

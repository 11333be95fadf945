"""Tests for vantage-point tree k-NN search against a brute-force reference."""

import math

import numpy as np

from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tests.samples import table
from tillroll.llm import queries, vantage_tree
from tillroll.llm.neighbours import build_index, find_nearest_neighbours, recall


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_neighbours(rows, query_rows, k: int) -> list[tuple]:
    def find_top_k(query_id, query):
        return sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]

    return [
        (query[0], rank, vec_id, score)
        for query in query_rows
        for rank, (score, vec_id) in enumerate(find_top_k(*query), 1)
    ]


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_ties(spark):
    grid = np.random.default_rng(1).integers(1, 9, (3000, 3)).astype(float)
    grid[::3] = grid[0]
    rows = list(enumerate(grid.tolist()))
    result_df = find_nearest_neighbours(
        build_index(embeddings(spark, rows)),
        embeddings(spark, rows[::50]),
        10,
        block_values=70,
    )
    assert_rows_equal(result_df.collect(), brute_force_neighbours(rows, rows[::50], 10))


def test_relaxed_search_prunes_more_within_approximation_bound():
    points = np.random.default_rng(2).normal(size=(20_000, 5))
    order, radii = vantage_tree.build_tree_layout(points)
    tree = vantage_tree.VantagePointTree(order, points[order], radii)
    exact, relaxed = (
        vantage_tree.KnnSearch(tree, np.arange(100), points[:100], 10, factor)
        for factor in (1, 3)
    )
    true_distances = np.sort(vantage_tree.distances(points[:100, None], points))[
        :, 1:11
    ]
    assert (exact.distances == true_distances).all() and (
        relaxed.distances <= 3 * true_distances
    ).all()
    assert relaxed.compared < 0.6 * exact.compared < 0.1 * 100 * len(points)


def test_ignores_invalid_rows_and_allows_fewer_than_k_neighbours(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [4.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
            (20, [1.0] * 5000),
        ],
    )
    assert_rows_equal(
        find_nearest_neighbours(build_index(df), df).collect(),
        brute_force_neighbours(valid_rows, valid_rows, 10),
    )


def test_empty_index_returns_no_rows(spark):
    result_df = find_nearest_neighbours(
        build_index(embeddings(spark, [])), embeddings(spark, [(1, [1.0])])
    )
    assert result_df.collect() == [] and recall(result_df, result_df) == 1


def test_query_meets_recall_target(spark, data_root):
    rows = (
        queries.read_table(spark, data_root / "sf0.1", "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    ground_truth = brute_force_neighbours(
        rows, [row for row in rows if row.vec_id % 100 == 0], 10
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result_df, table(spark, ground_truth, result_df.schema)) >= 0.95

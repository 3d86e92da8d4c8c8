import math

import numpy as np
import pytest

from tapewatch.llm import grid_join
from tapewatch.llm.grid_join import embedding_near_duplicates, find_candidate_leaf_pairs
from tests.comparing import values
from tests.llm.corpus import brute_force_clusters, make_df, with_clashing_columns

INVALID_EMBEDDINGS = (
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
)


def make_vectors(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<double>, label int", rows)
    )


def test_links_and_components_match_brute_force(spark, monkeypatch, settings):
    for name, size in {"BLOCK_ROWS": 16, "LEAF_ROWS": 3, "FAN_OUT": 4}.items():
        monkeypatch.setattr(grid_join, name, size)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(5)
    scattered_points = rng.normal(size=(300, 12)) * np.linspace(1, 0.2, 12) ** 2
    dense_cluster = scattered_points[0] + rng.normal(size=(100, 12)) * 0.1
    points = np.concatenate(
        [scattered_points, dense_cluster, np.tile(scattered_points[1], (60, 1))]
    )
    items = dict(enumerate(zip(points, rng.integers(0, 2, len(points)).tolist())))

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        return left[1] == right[1] and left[0] @ right[0] >= 0.93 * math.hypot(
            *left[0]
        ) * math.hypot(*right[0])

    vectors_df = make_vectors(
        spark,
        [(vec_id, point.tolist(), label) for vec_id, (point, label) in items.items()],
    )
    result_df = embedding_near_duplicates(
        vectors_df, within=["label"], grid_dimensions=4
    )
    assert values(result_df, *result_df.columns) == [
        (vec_id, num_links, component_id, vec_id == component_id)
        for vec_id, (num_links, component_id) in brute_force_clusters(
            items, is_near_duplicate
        ).items()
    ]


def test_invalid_or_mismatched_vectors_and_labels_have_no_links(spark):
    parallel = [([3.0, 4.0], 1), ([3e300, 4e300], 1), ([3e-300, 4e-300], 1)]
    unmatched = [
        ([3.0, 4.0], None),
        ([3.0, 4.0], None),
        ([3.0, 4.0], 2),
        ([3.0, 4.0, 0.0], 1),
        ([-3.0, -4.0], 1),
    ]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [
                *parallel,
                *unmatched,
                *[(embedding, 1) for embedding in INVALID_EMBEDDINGS * 2],
            ]
        )
    ]
    result_df = embedding_near_duplicates(
        make_vectors(spark, [*rows, rows[0], (None, *parallel[0])]), within=["label"]
    )
    assert values(result_df, "vec_id", "n_links", "component_id") == [
        (vec_id, 2, 0) if vec_id < len(parallel) else (vec_id, 0, vec_id)
        for vec_id in range(len(rows))
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_near_duplicates(make_vectors(spark, [])).isEmpty()


def test_prunes_distant_leaf_pairs():
    collinear_points = np.linspace(0, 100, 64 * grid_join.LEAF_ROWS)[:, None]
    all_indices = range(len(collinear_points))
    assert (
        len(
            list(
                find_candidate_leaf_pairs(
                    collinear_points, all_indices, all_indices, epsilon=0.1
                )
            )
        )
        == 64 + 63
    )


def test_rejects_out_of_range_cosine_threshold(spark):
    with pytest.raises(ValueError):
        embedding_near_duplicates(make_vectors(spark, []), threshold=1.5)

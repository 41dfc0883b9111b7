"""Tests that compare the operators with brute-force implementations on random data with a hot key."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from mirante.operators import (
    components,
    lookups,
    matrices,
    ordered,
    series,
    similarity,
    spelling,
    statistics,
)
from mirante.operators.history import join_versions_as_of
from mirante.operators.regression import (
    FeatureSpec,
    fit_linear_regression,
    fit_logistic_regression,
)
from mirante.operators.reshape import pivot_to_array, expand_pivot_columns
from mirante.operators.sizing import collect_bounded
from tests.builders import frame, to_row_multiset


@pytest.fixture
def sparse_rows(spark):
    rng = Random(1)
    positions = rng.sample(range(-20, 400), 200)
    rows = [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            pos,
            rng.choice([pos, *[None] * 8]),
        )
        for pos in positions
    ]
    return frame(spark, "key string, position bigint, value bigint", rows).repartition(
        3
    )


def test_blockwise_operators_match_window_functions(sparse_rows, as_if_large):
    window = Window.partitionBy("key").orderBy("position")
    block_id = ordered.get_block_id("position")
    filled_df = ordered.forward_fill(sparse_rows, ["key"], "position", ["value"])
    numbered_df = ordered.add_row_number(
        sparse_rows, ["key"], ["position"], block_id, into="number"
    )
    lagged_df = ordered.add_lag_column(
        sparse_rows, ["key"], ["position"], block_id, "value", into="before"
    )

    assert to_row_multiset(filled_df) == to_row_multiset(
        sparse_rows.withColumn("value", last("value", True).over(window))
    )
    assert to_row_multiset(numbered_df) == to_row_multiset(
        sparse_rows.withColumn("number", row_number().over(window))
    )
    assert to_row_multiset(lagged_df) == to_row_multiset(
        sparse_rows.withColumn("before", lag("value").over(window))
    )


def test_keep_first_and_last_return_entire_rows_including_nulls(spark):
    df = frame(
        spark,
        "key string, position int, value string",
        [("a", 2, "x"), ("a", 1, None), (None, 1, "y")],
    )
    assert to_row_multiset(ordered.keep_first(df, ["key"], ["position"])) == Counter(
        [("a", 1, None), (None, 1, "y")]
    )
    last_df = ordered.keep_last(df, ["key"], ["position"], size=count("*"))
    assert to_row_multiset(last_df) == Counter([("a", 2, "x", 2), (None, 1, "y", 1)])


def test_filter_by_keys_has_semi_join_semantics(spark, sparse_rows):
    keys_df = frame(spark, "key string", [("a",), ("a",), ("z",), (None,)])
    assert to_row_multiset(
        lookups.filter_by_keys(sparse_rows, keys_df, "key")
    ) == to_row_multiset(sparse_rows.where("key = 'a'"))
    assert lookups.filter_by_keys(sparse_rows, keys_df.limit(0), "key").isEmpty()


def test_group_stats_match_window_aggregates(sparse_rows):
    window = Window.partitionBy("key")
    expected_df = sparse_rows.dropna(subset="key").select(
        "*", count("*").over(window), F.min("position").over(window)
    )
    assert to_row_multiset(
        lookups.with_group_stats(sparse_rows, ["key"], "position")
    ) == to_row_multiset(expected_df)


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: lookups.with_group_stats(df, ["key"], "id"), id="group totals"
        ),
        pytest.param(
            lambda df: ordered.forward_fill(df, ["key"], "id", ["value"]),
            id="forward fill",
        ),
        pytest.param(
            lambda df: lookups.join_group_records(
                df, df.groupBy("key").count(), ["key"], ordered.get_block_id("id")
            ),
            id="attach by block",
        ),
    ],
)
def test_hot_key_is_distributed_across_partitions(
    spark, as_if_large, configure, operator
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(4000, numPartitions=2).selectExpr(
        "id", "id AS value", "if(id < 3600, -1, id) AS key"
    )
    partition_sizes = Counter(
        row.task
        for row in operator(df).withColumn("task", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 800


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "labels")) == 3
    with pytest.raises(ValueError, match="more than 3 labels"):
        collect_bounded(spark.range(4), 3, "labels")


def test_percentiles_match_numpy(spark, as_if_large):
    rng = Random(2)
    groups = {
        "hot": [
            rng.choice([1412.0, round(rng.lognormvariate(7, 1), 2)]) for _ in range(900)
        ],
        "signed": [rng.uniform(-5, 5) for _ in range(50)] + [0.0, 1e300],
        None: [3.0],
        "pair": [1.0, 1000.0],
    }
    df = frame(
        spark,
        "key string, value double",
        [(key, v) for key in groups for v in [*groups[key], None]],
    )
    quantiles = {"low": 0.0, "p10": 0.1, "p50": 0.5, "high": 1.0}
    actual = {
        row.key: row
        for row in statistics.compute_exact_percentiles(
            df, ["key"], "value", quantiles
        ).collect()
    }
    for key, values in groups.items():
        assert actual[key]["count"] == len(values)
        assert [actual[key][name] for name in quantiles] == pytest.approx(
            np.quantile(values, list(quantiles.values()))
        )


def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(statistics, "LOT_BITS", 5)
    df = spark.range(3001).selectExpr(
        "id", "CASE WHEN id < 2900 THEN 'hot' WHEN id < 3000 THEN 'small' END AS key"
    )
    sample_df = statistics.stratified_sample(
        df.repartition(5), ["key"], ["id"], one_in=10
    )

    strata = defaultdict(list)
    for row in df.withColumn("lot", xxhash64(lit(0), "id")).orderBy("lot").collect():
        strata[row.key].append(row.id)
    quotas = {key: ceil(len(ids) / 10) for key, ids in strata.items()}
    expected = [
        (id_, key, len(ids), len(ids) / quotas[key])
        for key, ids in strata.items()
        for id_ in ids[: quotas[key]]
    ]
    assert to_row_multiset(sample_df) == Counter(expected)


@pytest.mark.parametrize("batch_edges", [3, 40, 10_000])
def test_connected_components_on_path_star_and_cycle_graphs(
    spark, configure, batch_edges
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_edges)})
    path_nodes = Random(3).sample(range(-100, 200), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2**62, leaf) for leaf in range(1000, 1150)),
    ]
    edges += [(501, 502), (502, 503), (503, 501), (502, 501), (600, 600)]
    expected = {
        **dict.fromkeys(path_nodes, -100),
        **dict.fromkeys([2**62, *range(1000, 1150)], 1000),
    }
    expected |= dict.fromkeys([501, 502, 503], 501)
    actual_df = components.connected_components(
        frame(spark, "a bigint, b bigint", edges)
    )
    sizes = Counter(expected.values())
    assert to_row_multiset(actual_df) == Counter(
        (node, min_id, sizes[min_id]) for node, min_id in expected.items()
    )


def test_connected_components_handles_string_ids_and_empty_input(spark):
    edges_df = frame(
        spark, "a string, b string", [("b", "c"), ("c", "a"), ("x", None), ("y", "y")]
    )
    assert to_row_multiset(components.connected_components(edges_df)) == Counter(
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
    )
    assert components.connected_components(edges_df.where("false")).isEmpty()


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_fuzzy_match_names_agrees_with_brute_force(spark):
    rng = Random(4)
    names = sorted(
        {"".join(rng.choices("abçd", k=rng.randint(0, 11))) for _ in range(700)}
    )
    candidates = list(enumerate(rng.sample(names, 30)))
    nearest = {
        name: min(
            (edit_distance(name, candidate), code) for code, candidate in candidates
        )
        for name in names
    }
    names_df = frame(spark, "name string", [(name,) for name in names])
    actual_df = spelling.fuzzy_match_names(
        names_df, frame(spark, "code int, name string", candidates), "name", 2, ["code"]
    )
    expected = [
        (name, distance, code)
        for name, (distance, code) in nearest.items()
        if distance <= 2
    ]
    assert to_row_multiset(actual_df, "name", "distance", "code") == Counter(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_find_similar_items_returns_each_pair_once(spark, as_if_large, threshold):
    rng = Random(5)
    token_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(0, 10))) for _ in range(120)
    ] + [set("abcdefg")] * 40
    items = [
        (rng.choice("xxy"), item_id, tokens)
        for item_id, tokens in enumerate(token_sets)
    ]
    expected = [
        (left_town, left_id, right_id, len(left & right) / len(left | right))
        for (left_town, left_id, left), (right_town, right_id, right) in combinations(
            items, 2
        )
        if left_town == right_town
        and left
        and len(left & right) / len(left | right) >= threshold
    ]
    df = frame(
        spark,
        "town string, item bigint, tokens array<string>",
        [(t, i, sorted(s)) for t, i, s in items],
    )
    assert to_row_multiset(
        similarity.find_similar_items(df, ["town"], threshold)
    ) == Counter(expected)


def test_two_way_effects_match_closed_form_solution(spark):
    rng = Random(6)
    rows = [
        (rng.choice([0, 0, 1, 2]), rng.randrange(4), rng.gauss(7, 1))
        for _ in range(200)
    ] + [(3, 4, 12.0)]
    design = np.array(
        [np.concatenate([np.eye(4)[town], np.eye(5)[job]]) for town, job, _ in rows]
    )
    values = np.array([value for *_, value in rows])
    expected = np.linalg.solve(
        design.T @ design + np.eye(9), design.T @ (values - values.mean())
    )

    df = frame(spark, "town bigint, job bigint, value double", [*rows, (None, 1, 99.0)])
    effect_dfs = matrices.fit_two_way_effects(
        df, "town", "job", F.col("value"), penalty=1
    )
    assert [
        row.effect for effect_df in effect_dfs for row in sorted(effect_df.collect())
    ] == pytest.approx(expected)


def test_fitted_margins_match_targets(spark):
    weights = np.array([[901, 1, 1], [1, 4, 1]])
    row_targets = [1.0, 99.0]
    col_targets = [50.0, 20.0, 30.0]
    rows = [
        (row, col, weight, row_targets[row], col_targets[col])
        for (row, col), weight in np.ndenumerate(weights)
    ]
    cells_df = frame(
        spark,
        "row int, column int, weight bigint, row_target double, column_target double",
        rows,
    )
    fitted = np.reshape(
        [cell.fitted for cell in sorted(matrices.fit_margins(cells_df).collect())],
        (2, 3),
    )
    assert [*fitted.sum(axis=1), *fitted.sum(axis=0)] == pytest.approx(
        row_targets + col_targets
    )
    assert np.linalg.matrix_rank(fitted / weights, tol=1e-9) == 1


def test_leading_eigenvector_converges_with_small_eigengap(spark):
    eigenvectors = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4))).Q
    matrix = eigenvectors @ np.diag([10, 9.5, 1, 0]) @ eigenvectors.T
    cells_df = frame(
        spark,
        "row int, column int, entry double",
        [(*index, x) for index, x in np.ndenumerate(matrix)],
    )
    actual = [
        row.value
        for row in sorted(matrices.compute_leading_eigenvector(cells_df).collect())
    ]
    assert actual == pytest.approx(
        eigenvectors[:, 0] * np.sign(eigenvectors[:, 0].sum())
    )
    assert matrices.compute_leading_eigenvector(
        cells_df.withColumn("entry", lit(0.0))
    ).isEmpty()


def test_decomposition_recovers_seasonality_and_isolates_outlier(spark):
    seasonal = [30, -30, 10, -10, 0, 0, 50, -50, 5, -5, 0, 0]
    rows = [
        ("long", m, 2 * m + seasonal[m % 12] + (600 if m == 40 else 0))
        for m in range(96)
    ]
    rows += [("short", m, m) for m in range(5)]
    result = series.decompose_series(
        frame(spark, "key string, month int, value bigint", rows), ["key"], "value"
    ).collect()
    long_rows = [row for row in result if row.key == "long"]

    assert [row.trend + row.season + row.irregular for row in result] == pytest.approx(
        [row.value for row in result]
    )
    assert [row.season for row in long_rows] == pytest.approx(
        [seasonal[row.month % 12] for row in long_rows], abs=1e-9
    )
    assert max(long_rows, key=lambda row: abs(row.irregular)).month == 40
    assert {(row.trend, row.season) for row in result if row.key == "short"} == {(2, 0)}


def test_linear_and_logistic_regressions_recover_known_effects(spark):
    df = spark.range(4000).selectExpr(
        "id", "int(id % 2) AS kind", "double(id div 2 % 5) AS size"
    )
    features = FeatureSpec({"kind": [1, 7]}, quantities=["size"], bands=["band"])
    df = df.withColumn("band", F.col("size"))
    prediction = fit_linear_regression(df, features, expr("1 + 2 * kind - size / 2"))
    probability = fit_logistic_regression(
        df, features, expr("id div 10 % 10 < if(kind = 1, 8, 2)")
    )

    scored = (
        frame(spark, "kind int, size double", [(1, 4.0), (None, None)])
        .select(prediction, probability)
        .collect()
    )
    assert [value for row in scored for value in row] == pytest.approx(
        [1, 0.8, 1, 0.2], abs=0.04
    )


def test_prediction_raises_when_training_data_is_empty(spark):
    df = spark.range(3).selectExpr("int(id) AS kind")
    prediction = fit_linear_regression(
        df.limit(0), FeatureSpec({"kind": [1]}), F.col("kind")
    )
    with pytest.raises(Exception, match="no rows to learn from"):
        df.select(prediction).collect()


def test_pivot_uses_single_aggregation_for_all_labels(spark):
    rows = [
        (1, "b", 5, 1),
        (1, "a", 6, 2),
        (1, "a", 7, 3),
        (2, "c", None, 4),
        (3, "a", 8, 5),
    ]
    rows += [(4, f"x{pos}", 0, pos) for pos in range(6, 300)]
    long_df = frame(spark, "key int, label string, value int, place int", rows)
    pivoted_df, labels = pivot_to_array(long_df, ["key"], "label", "value", ["place"])
    wide_df, column_labels = expand_pivot_columns(pivoted_df, labels)
    assert list(column_labels.items())[:3] == [("1", "b"), ("2", "a"), ("3", "c")]
    expected = [
        (1, 5, 7, None, None),
        (2, None, None, None, None),
        (3, None, 8, None, None),
        (4, None, None, None, 0),
    ]
    assert to_row_multiset(wide_df, "key", "1", "2", "3", str(len(labels))) == Counter(
        expected
    )
    assert (
        wide_df._jdf.queryExecution().optimizedPlan().toString().count("collect_list")
        == 1
    )


def test_as_of_join_returns_effective_version_for_each_timestamp(spark):
    versions = [
        (datetime(2024, 1, 2), "a"),
        (datetime(2024, 1, 2), "b"),
        (datetime(2024, 3, 1, 12), "0"),
    ]
    expected = {
        datetime(1999, 1, 1): "b",
        datetime(2024, 1, 2): "b",
        datetime(2024, 3, 1, 11): "b",
    }
    expected |= {datetime(2024, 3, 1, 12): "0", datetime(2030, 1, 1): "0"}
    timestamps_df = frame(spark, "t timestamp_ntz", zip(expected))
    versions_df = frame(spark, "t timestamp_ntz, v string", versions)
    assert (
        dict(join_versions_as_of(timestamps_df, versions_df, "t", "v").collect())
        == expected
    )
    assert dict(
        join_versions_as_of(timestamps_df, versions_df.limit(0), "t", "v").collect()
    ) == dict.fromkeys(expected)

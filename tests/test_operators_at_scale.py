"""Test the operators' small-table and large-table strategies on skewed data against brute-force references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaymill.operators.distributions import area_under_roc, numeric_histograms
from assaymill.operators.graphs import connected_components, set_overlaps
from assaymill.operators.joins import Lookup, band_join, hot_key_salts, salted_join
from assaymill.operators.ordered import running_totals, with_previous
from assaymill.operators.outliers import boxplots
from assaymill.operators.quantiles import exact_quantiles
from assaymill.operators.trimming import trim_outliers
from assaymill.plans.analysis.profiles import iterated_outlier_trimming
from assaymill.plans.reports.subjects import sample_mixup_groups
from tests.comparing import (
    assert_rows,
    parametrize_tables,
    get_executed_plan,
    read_stored_rows,
)


@pytest.fixture(params=["small", "large"])
def either_strategy(request):
    if request.param == "large":
        request.getfixturevalue("large_table_strategies")


def make_grouped_df(spark, values_by_group):
    rows = [
        (group, float(value))
        for group, values in values_by_group.items()
        for value in values
    ]
    return spark.createDataFrame(rows, "key string, value double")


def trim_outliers_reference(values):
    inliers, iterations = np.array(values, float), 0
    while True:
        q1, q3 = np.quantile(inliers, [0.25, 0.75])
        in_bounds = (inliers >= q1 - 1.5 * (q3 - q1) - 1e-9) & (
            inliers <= q3 + 1.5 * (q3 - q1) + 1e-9
        )
        if in_bounds.all():
            return (
                iterations,
                len(inliers),
                len(values) - len(inliers),
                float(inliers.min()),
                float(inliers.max()),
            )
        inliers = inliers[in_bounds]
        iterations = iterations + 1


def connected_components_reference(node_sets):
    components = []
    for nodes in (members for members in node_sets if len(members) > 1):
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if not component & nodes
        ] + [nodes.union(*overlapping)]
    return components


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, either_strategy, how):
    fact_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 50, 7)) AS key", "id % 5 AS amount"
    )
    dim_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )
    expected = fact_df.join(
        dim_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert_rows(Lookup(dim_df, ["key"]).join(fact_df, how), expected)


def test_large_lookup_avoids_broadcast_and_balances_hot_key(
    spark, large_table_strategies
):
    fact_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined_df = Lookup(spark.range(-1, 30_000).toDF("key"), ["key"]).join(fact_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.25 * np.mean(
        partition_sizes
    )


def test_salted_join_balances_partitions_when_both_sides_are_skewed(spark):
    left, right = (
        spark.range(4000).selectExpr("greatest(id, 2999) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = salted_join(left, right, ["key"], hot_key_salts(left, right, ["key"]))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum(F.expr("a * b")))
        .collect()
    )
    _, sizes, products = zip(*partition_stats)
    assert (
        sum(sizes) == 3000**2 + 1000
        and len(sizes) == 8
        and max(sizes) < 1.3 * np.mean(sizes)
    )
    assert sum(products) == sum(range(3000)) ** 2 + sum(
        value**2 for value in range(3000, 4000)
    )


def test_set_overlaps_finds_all_pairs_with_skewed_membership(spark):
    memberships_df = spark.range(1500).selectExpr(
        "id % 1000 AS team", "id DIV 1000 AS member"
    )
    counts_df = set_overlaps(memberships_df, "team", "member").groupBy("shared").count()
    assert_rows(counts_df, [(2, 500 * 499 // 2), (1, (1000 * 999 - 500 * 499) // 2)])


def test_band_join_returns_exactly_the_pairs_within_tolerance(spark, either_strategy):
    rng = random.Random(1)
    left, right = (
        [(row, rng.choice([1, 1, 2, 3]), rng.randint(-60, 60)) for row in range(300)]
        for _ in range(2)
    )
    dfs = (
        spark.createDataFrame(rows, [name, "key", "at"])
        for rows, name in [(left, "a"), (right, "b")]
    )
    expected = [
        (a, b)
        for a, a_key, a_at in left
        for b, b_key, b_at in right
        if a_key == b_key and abs(a_at - b_at) <= 5
    ]
    assert_rows(band_join(*dfs, ["key"], "at", 5).select("a", "b"), expected)


def test_exact_quantiles(spark, either_strategy):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(0, 6, 3000) * rng.choice([-1, 1], 3000),
        "far outlier": [*rng.random(500), 1e12],
        "ties": [0.35] * 400 + [0.35 + 1e-9] * 30 + [0.0, -0.0, 35],
        "tiny": [0.0, 5e-324] * 40,
        "lone": [3],
        None: range(100),
    }
    quantiles = {"least": 0, "q1": 0.25, "median": 0.5, "p95": 0.95, "greatest": 1}
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
    ]
    df = make_grouped_df(spark, groups)
    assert_rows(exact_quantiles(df, ["key"], quantiles), expected)
    assert_rows(
        exact_quantiles(
            df.groupBy("key", "value").count(), ["key"], quantiles, weight="count"
        ),
        expected,
    )


def test_boxplot_interpolates_quartiles_and_uses_inclusive_fences(spark):
    stats_df = boxplots(
        make_grouped_df(
            spark, {"plain": [1, 2, 4, 10], "fence": [-9, 0.1, 0.2, 0.3, 0.6]}
        ),
        ["value"],
        ["key"],
    )
    expected = [
        ("plain", 4, 1.75, 3.0, 5.5, 1.0, 10.0, 0),
        ("fence", 5, 0.1, 0.2, 0.3, 0.1, 0.6, 1),
    ]
    assert_rows(stats_df.drop("column_name"), expected)


def test_histograms_match_numpy(spark):
    columns = {"tenths": [i / 10 for i in range(11)], "con.stant": [2.0] * 11}
    df = spark.createDataFrame(list(zip(*columns.values())), list(columns)).withColumn(
        "blank", F.lit(float("nan"))
    )
    expected = []
    for name, values in columns.items():
        counts, edges = (array.tolist() for array in np.histogram(values, 10))
        expected += [(name, i, edges[i], edges[i + 1], counts[i]) for i in range(10)]
    assert_rows(numeric_histograms(df), expected)


def test_running_totals_and_lag_across_partitions(spark, either_strategy):
    rng = random.Random(2)
    rows = [
        (rng.choice([5, rng.randrange(40)]), position, rng.randint(-3, 9))
        for position in range(600)
    ]
    totals = Counter()
    last_position = {}
    expected = []
    for key, position, amount in rows:
        totals[key] += amount
        expected.append((position, key, totals[key], last_position.get(key)))
        last_position[key] = position
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, at int, amount int"
    )
    totals_df = running_totals(df, ["key"], "at", ["amount"]).select(
        "at", "running_amount", "total_amount"
    )
    assert_rows(
        totals_df,
        [
            (position, running_total, totals[key])
            for position, key, running_total, _ in expected
        ],
    )
    lagged_df = with_previous(df, ["key"], ["at"], ["at"]).select("at", "previous.at")
    assert_rows(
        lagged_df, [(position, previous) for position, _, _, previous in expected]
    )


def test_area_under_roc_gives_ties_half_weight(spark):
    scored_df = spark.createDataFrame(
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)], ["score", "label"]
    )
    assert_rows(area_under_roc(scored_df, "score", "label"), [(0.875,)])


def test_trim_outliers_iterates_until_convergence(spark, either_strategy):
    rng = np.random.default_rng(2)
    groups = {
        "geometric": 1.025 ** np.arange(300),
        "heavy tails": rng.standard_t(1.5, 400).round(2),
        "ties": [1] * 50 + [2, 9],
        "lone": [4],
        "even": range(200),
    }
    expected = [
        (key, *trim_outliers_reference(values)) for key, values in groups.items()
    ]
    assert expected[0][1] > 2
    assert_rows(
        trim_outliers(make_grouped_df(spark, groups), "value", ["key"]), expected
    )


@parametrize_tables("lab", "awkward", "empty")
def test_outlier_trimming_per_project(spark, tables):
    values_by_project = defaultdict(list)
    for row in read_stored_rows(tables, "sample_archive"):
        if row["detection_value"] is not None and np.isfinite(row["detection_value"]):
            values_by_project[row["project_name"]].append(row["detection_value"])
    expected = [
        (name, *trim_outliers_reference(values))
        for name, values in values_by_project.items()
    ]
    assert_rows(iterated_outlier_trimming(spark, tables), expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark, either_strategy):
    chain = random.Random(3).sample(range(300), 300)
    star = [(500, leaf) for leaf in range(400, 600)]
    cycle = [(700, 701), (701, 702), (702, 700)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, (900, 900)]
    expected = [
        (node, min(nodes))
        for nodes in connected_components_reference(map(set, edges))
        for node in nodes
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


@parametrize_tables("lab", "conflicting", "empty")
def test_mixup_groups(spark, tables):
    subjects = defaultdict(set)
    for row in read_stored_rows(tables, "subject_samples") + read_stored_rows(
        tables, "registration_feed"
    ):
        if (row["sample_id"] or 0) > 0 and (row["subject_id"] or 0) > 0:
            subjects[row["sample_id"]].add(row["subject_id"])
    expected = [
        (subject, min(group), len(group))
        for group in connected_components_reference(subjects.values())
        for subject in group
    ]
    assert_rows(sample_mixup_groups(spark, tables), expected)

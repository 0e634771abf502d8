"""Tests for the as-of join, running totals and connected components against brute force."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import functions as F

from shelfcast.operators.components import connected_components
from shelfcast.operators.joins import join_as_of
from shelfcast.operators.pairs import count_cooccurrences
from shelfcast.operators.ranking import running_totals
from shelfcast.session import overridden, create_small_df
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_DATA_SETTINGS


def test_as_of_join_matches_latest_candidate(spark):
    rng = random.Random(2)
    times = [
        None,
        *(datetime(1969, 12, 31, 20) + timedelta(minutes=20 * n) for n in range(40)),
    ]

    def generate_rows(count, keys):
        return [
            (rng.choice(keys), rng.choice(times), rng.randrange(3))
            for _ in range(count)
        ]

    events = generate_rows(200, ["hot", "rare", "new", None])
    candidates = generate_rows(50, ["hot"] * 8 + ["rare", None])
    schema = "key string, at timestamp_ntz, detail int"
    with overridden(spark, LARGE_DATA_SETTINGS):
        dfs = (create_small_df(spark, rows, schema) for rows in (events, candidates))
        joined = join_as_of(*dfs, ["key"], "at").collect()

    def find_latest_match(key, ts):
        eligible = (
            c[1:]
            for c in candidates
            if key and ts and c[0] == key and c[1] and c[1] <= ts
        )
        return max(eligible, default=None)

    actual = [(*row[:3], row.match and tuple(row.match)) for row in joined]
    assert_same_rows(
        actual, [(*event, find_latest_match(*event[:2])) for event in events]
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    values = random.Random(3).sample(range(-500, 500), 300)
    df = create_small_df(spark, [(value,) for value in values], "value int")
    with overridden(spark, LARGE_DATA_SETTINGS):
        cumulative_df, totals = running_totals(
            df, [F.desc("value")], {"rank": F.lit(1), "so_far": F.col("value")}
        )
    sorted_values = sorted(values, reverse=True)
    assert totals == {"rank": 300, "so_far": sum(values)}
    assert_same_rows(
        cumulative_df, zip(sorted_values, range(1, 301), accumulate(sorted_values))
    )


def test_running_totals_on_empty_input(spark):
    cumulative_df, totals = running_totals(
        spark.range(0), ["id"], {"so_far": F.col("id")}
    )
    assert (cumulative_df.collect(), totals) == ([], {"so_far": 0})


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(4).sample(range(100), 100)
    edges = [*pairwise(path_nodes), *((299, n) for n in range(200, 299))]
    edges += [(301, 302), (302, 303), (303, 301), (302, 301), (400, 400)]
    with overridden(spark, LARGE_DATA_SETTINGS):
        roots = connected_components(
            create_small_df(spark, edges, "a int, b int")
        ).collect()
    components = (range(100), range(200, 300), range(301, 304))
    assert sorted(roots) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def test_cooccurrences_are_counted_once_when_groups_are_split_into_blocks(spark):
    members = spark.range(1200).selectExpr(
        "explode(array(-1, id % 400, 1000 + id, 5000 + id DIV 600)) AS group",
        "id AS item",
    )
    is_invalid = (
        "groups <> 1 + int(a % 400 = b % 400) + int(a DIV 600 = b DIV 600) OR a >= b"
    )
    pairs = count_cooccurrences(members, block_items=50).selectExpr(
        "count(*)", f"count_if({is_invalid})"
    )
    assert pairs.first() == (1200 * 1199 // 2, 0)

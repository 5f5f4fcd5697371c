from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, sha1, when

from tests.builders import at, utc
from tests.support import assert_same_rows, collect_rows
from wardlake.operators import graphs
from wardlake.operators.calendar import generate_time_windows
from wardlake.operators.intervals import sum_events_in_intervals
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import (
    pack_json_envelope,
    get_latest_records,
    union_all,
    with_columns_evaluated_once,
)
from wardlake.operators.widen import expand_map_to_columns


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small inputs span many partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_position_matches_row_number_when_group_spans_partitions(
    spark, many_tasks, groups
):
    key = when(col("id") < 3000, 0).when(col("id") < 4500, col("id") % 40)
    df = spark.range(5000, numPartitions=5).withColumns(
        {"key": key, "value": F.hash("id") % 50}
    )
    window = Window.partitionBy(*groups)
    expected_df = df.withColumns(
        {
            "position": row_number().over(window.orderBy(desc("value"), "id")),
            "size": F.count("*").over(window),
        }
    )
    assert_same_rows(
        with_position(df, groups, [desc("value"), "id"], "size"),
        collect_rows(expected_df),
    )


def test_interval_totals_match_brute_force(spark, many_tasks):
    rng = random.Random(3)

    def generate_timestamp():
        return utc("1969-12-31 23:00") + timedelta(minutes=rng.randrange(120))

    events = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            generate_timestamp(),
            rng.choice([1, 5, None]),
        )
        for _ in range(800)
    ]
    intervals = [
        (
            i // 2,
            rng.choice(["hot", "cold", "idle"]),
            *sorted([generate_timestamp(), generate_timestamp()]),
        )
        for i in range(120)
    ]
    expected = Counter()
    for owner, key, start, end in intervals:
        expected[owner] += sum(
            amount or 0
            for event_key, event_time, amount in events
            if event_key == key and start <= event_time <= end
        )
    totals_df = sum_events_in_intervals(
        spark.createDataFrame(
            intervals, "owner int, key string, start timestamp, end timestamp"
        ),
        spark.createDataFrame(events, "key string, at timestamp, amount int"),
        "key",
        "owner",
        ["amount"],
    )
    assert dict(totals_df.collect()) == dict(expected)


def test_graph_traversal_continues_beyond_levels_per_merge(spark):
    num_nodes = graphs.LEVELS_PER_MERGE + 4
    edges_df = spark.range(num_nodes).select(
        col("id").alias("source"), ((col("id") + 1) % num_nodes).alias("target")
    )
    start_df = spark.range(1).toDF("node")
    assert sorted(graphs.find_nearest_origins(start_df, edges_df).collect()) == [
        (node, node, 0) for node in range(num_nodes)
    ]
    paths_df = graphs.find_simple_paths(
        start_df.withColumn("path", lit("r")), edges_df.withColumn("label", lit("x"))
    )
    assert sorted(paths_df.collect()) == [
        (node, "r" + "/x" * node, node) for node in range(num_nodes)
    ]


def test_get_latest_records_returns_whole_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(None, 1, "old"), (None, 2, None), (7, None, "a"), (7, 0, "b")],
        "k int, t int, v string",
    )
    assert set(get_latest_records(df, ["k"], ["t"]).collect()) == {
        (None, 2, None),
        (7, 0, "b"),
    }


def test_computed_column_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(3), digest=sha1(col("id").cast("string"))
    ).where("digest > '4'")
    assert df._jdf.queryExecution().optimizedPlan().toString().count("sha1") == 1


def test_union_all_resolves_columns_by_name(spark):
    dfs = [spark.range(1).select(lit(1).alias(name)) for name in "aba"]
    assert Counter(union_all(dfs).collect()) == {(1, None): 2, (None, 1): 1}


def test_json_envelope_preserves_nulls_and_can_be_empty(spark):
    df = spark.createDataFrame([(1, None, 7)], "a int, `b.c` int, d int")
    assert pack_json_envelope(df, ["a"]).first() == ('{"b.c":null,"d":7}', 1)
    assert pack_json_envelope(df, df.columns).first().json == "{}"


def test_expand_map_to_columns_preserves_all_entries(spark, run):
    fields = {"CPF": "1", "cpf": "2", "id": "3", " ": "4", "rare": "5"}
    df = spark.createDataFrame(
        [(1, fields), (2, dict.fromkeys(list(fields)[:4]))],
        "id int, fields map<string,string>",
    )
    wide_df = expand_map_to_columns(df, run.table("test", "wide")).where("id = 1")
    assert collect_rows(wide_df) == [
        {
            "id": 1,
            "CPF": "1",
            "cpf_1": "2",
            "id_1": "3",
            "rare": "5",
            "other_fields": {" ": "4"},
        }
    ]


@pytest.mark.parametrize(
    ("hours", "count", "last"),
    [(2, 12, "23:59:59"), (1.5, 16, "23:59:59"), (5, 4, "19:59:59")],
)
def test_incomplete_last_window_is_dropped(spark, hours, count, last):
    windows = collect_rows(
        generate_time_windows(spark, at("2026-01-01"), at("2026-01-02"), hours)
    )
    assert (len(windows), windows[-1]["window_end"]) == (
        count,
        at(f"2026-01-01 {last}"),
    )

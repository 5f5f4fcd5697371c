from __future__ import annotations

import random
import zipfile
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.support import assert_same_rows
from wardlake import storage
from wardlake.session import checkpoint_root, scratch_folder
from wardlake.sinks.files import (
    write_daily_documents,
    write_files,
    write_lines,
    write_zipped_lines,
)
from wardlake.sinks.keyed import KeyedTable
from wardlake.sinks.tables import (
    DAY,
    MONTH,
    ROUTE,
    WriteMode,
    TableExistsError,
    cast_columns_to_string,
    with_route_partition,
)


def make_days_df(spark, *days):
    return spark.createDataFrame([(date(2026, 5, day),) for day in days], "day date")


def test_csv_staging_table_round_trips_arbitrary_text(spark, run):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices('a;,"\\\r\n \t#\0\ufeffé', k=rng.randrange(6)))
        for _ in range(3000)
    ]
    rows = [
        {"first": first, "second": second}
        for first, second in zip(texts, reversed(texts))
    ]
    table = run.table("test", "texts", csv_separator=";")
    table.stage(spark.createDataFrame(rows), lit(date(2026, 5, 1)), WriteMode.APPEND)
    assert_same_rows(table.read_text(["first", "second"]), rows)


def test_all_column_types_are_cast_to_string(spark):
    df = spark.sql(
        "select null a, true `b.c`, timestamp_ntz '2026-01-01 10:00:00.120' d, named_struct('e', null) f"
    )
    assert cast_columns_to_string(df).first() == (
        "",
        "true",
        "2026-01-01 10:00:00.12",
        '{"e":null}',
    )


@pytest.mark.parametrize(
    ("mode", "days"),
    [
        (WriteMode.APPEND, [1, 2, 2, 3]),
        (WriteMode.REPLACE, [2, 3]),
        (WriteMode.REPLACE_PARTITIONS, [1, 2, 3]),
        (WriteMode.SKIP, [1, 2]),
    ],
)
def test_write_modes_on_new_and_existing_table(spark, run, mode, days):
    table = run.table("test", "days")
    for df in (
        make_days_df(spark).limit(0),
        make_days_df(spark, 1, 2),
        make_days_df(spark, 2, 3),
        make_days_df(spark),
    ):
        table.stage(df, col("day"), mode)
    assert sorted(table.read_text([MONTH, DAY]).collect()) == [
        ("05", f"2026-05-0{day}") for day in days
    ]


def test_append_does_not_commit_temp_files_from_killed_write(spark, run):
    table = run.table("test", "numbers", folders=())
    spark.range(5).write.parquet(
        f"{table.path}/_temporary/0/task_202601010000_0001_m_000000"
    )
    table.write(spark.range(1), WriteMode.APPEND)
    assert table.read().count() == 1


def test_failed_replace_preserves_existing_rows(spark, run):
    table = run.table("test", "numbers", folders=())
    table.write(spark.range(3), WriteMode.REPLACE)
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id < 7, id, raise_error('stopped')) id"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, WriteMode.REPLACE, rebalance=False)
    table.write(spark.range(0), WriteMode.REPLACE)
    assert table.read().count() == 3


def test_distinct_names_map_to_distinct_route_partitions(spark):
    names = ["a_b", "a b", "a/b", "n" * 200, "n" * 201, "n" * 202]
    routes = [
        row[ROUTE]
        for row in with_route_partition(
            spark.createDataFrame(zip(names), "name string"), "name"
        ).collect()
    ]
    assert (
        routes[0] == "a_b"
        and len(set(routes)) == len(names)
        and max(map(len, routes)) < 240
    )


def test_fail_mode_raises_if_table_exists(spark, run):
    table = run.table("test", "days")
    table.stage(make_days_df(spark, 1), col("day"), WriteMode.FAIL)
    with pytest.raises(TableExistsError):
        table.stage(make_days_df(spark, 2), col("day"), WriteMode.FAIL)


def test_single_day_read_prunes_other_partitions(spark, run):
    table = run.table("test", "days", csv_separator=",")
    table.stage(make_days_df(spark, 1, 2), col("day"), WriteMode.APPEND)
    (input_file,) = table.read_text(["day"], date(2026, 5, 2)).inputFiles()
    assert "/ano_particao=2026/mes_particao=05/data_particao=2026-05-02/" in input_file
    assert table.read_text(["day"], date(2026, 5, 3)).collect() == []


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_unsafe_table_names_are_rejected(run, name):
    with pytest.raises(ValueError):
        run.table("dataset", name)


def test_invalid_file_name_does_not_block_other_writes(spark, lake):
    files = [
        ("a/b", b"1"),
        ("a/b/c", b"2"),
        ("../outside", b"3"),
        ("n" * 300, b"4"),
        ("a", b"5"),
        (None, b"6"),
        ("d", b""),
    ]
    results_df = write_files(
        spark.createDataFrame(files, "target_path string, payload binary").coalesce(1),
        str(lake),
    )
    assert [row.write_error is None for row in results_df.collect()] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert {
        str(path.relative_to(lake)) for path in lake.parent.rglob("*") if path.is_file()
    } == {"a/b", "d"}


def test_lines_are_written_in_order_across_batches(spark, lake):
    lines_df = spark.range(50_000, numPartitions=4).selectExpr(
        "concat('d/', id % 2) target_path", "-id line_no", "string(id) line"
    )
    write_lines(lines_df, str(lake))
    assert (lake / "d/1").read_text().split() == [
        str(number) for number in range(49_999, 0, -2)
    ]


@pytest.mark.parametrize(
    "line_no",
    ["id", "id * id * id", "lpad(id, 5, '0')", "1"],
    ids=["dense", "sparse", "text", "open order"],
)
def test_large_text_file_is_sorted_in_parallel_and_written_intact(
    spark, lake, configure, monkeypatch, line_no
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    large_df = spark.range(40_000).selectExpr(
        "'b.csv' target_path", f"{line_no} line_no", "concat('é ', id) line"
    )
    headers_df = spark.createDataFrame(
        [("a.csv", "a"), ("b.csv", "b"), ("c.csv", "")],
        "target_path string, line string",
    )
    original_sort = type(large_df).sortWithinPartitions
    partition_sizes = []

    def count_and_sort(rows, *sort_cols):
        partition_sizes.extend(
            count for _, count in rows.groupBy(spark_partition_id()).count().collect()
        )
        return original_sort(rows, *sort_cols)

    monkeypatch.setattr(type(large_df), "sortWithinPartitions", count_and_sort)
    write_lines(
        large_df.union(large_df).unionByName(headers_df, allowMissingColumns=True),
        str(lake),
    )
    contents = {path.name: path.read_bytes().decode() for path in lake.iterdir()}
    header, *actual = contents.pop("b.csv").splitlines(keepends=True)
    expected = [f"é {number // 2}\n" for number in range(80_000)]
    assert (
        header == "b\n"
        and sorted(actual) == sorted(expected)
        and (line_no == "1" or actual == expected)
    )
    assert contents == {"a.csv": "a\n", "c.csv": "\n"}
    assert max(partition_sizes) < len(expected) / 3
    assert not [
        name
        for name in storage.Folder(checkpoint_root(spark)).names()
        if name.startswith("pieces")
    ]


def test_large_document_is_sorted_across_part_files(spark, lake):
    lines_df = spark.range(400_000).selectExpr(
        "date '2026-05-01' day",
        "hash(id) place",
        "concat(hash(id), ' ', sha1(string(id))) line",
    )
    write_daily_documents(lines_df, str(lake), ["place"])
    part_files = sorted((lake / "day=2026-05-01").glob("part-*"))
    sort_keys = [
        int(line.split()[0])
        for part in part_files
        for line in part.read_text().splitlines()
    ]
    assert (
        len(part_files) > 1
        and len(sort_keys) == 400_000
        and sort_keys == sorted(sort_keys)
    )


def summed(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def totals(spark, run) -> KeyedTable:
    initial_df = spark.createDataFrame([(1, 1), (2, 1)], "key long, total long")
    table = KeyedTable(spark, run.path("test", "totals"), initial_df.schema, col("key"))
    table.merge(initial_df, summed, batch_no=0)
    return table


def test_merge_rewrites_only_affected_shards_once_per_batch(spark, totals):
    files_before = set(totals.read().inputFiles())
    for _ in range(2):
        totals.merge(spark.createDataFrame([(2, 5)], totals.schema), summed, batch_no=1)
    assert dict(totals.read().collect()) == {1: 1, 2: 6}
    assert len(files_before & set(totals.read().inputFiles())) == 1
    totals.merge(spark.createDataFrame([(1, 5)], totals.schema), summed)
    assert not files_before & set(totals.read().inputFiles())


def test_failed_merge_leaves_previous_state_readable(spark, totals):
    batch_df = spark.createDataFrame([(1, 5), (2, 5)], totals.schema)
    with pytest.raises(PySparkException):
        totals.merge(
            batch_df,
            lambda rows: rows.withColumn("total", raise_error("stopped").cast("long")),
            batch_no=1,
        )
    assert dict(totals.read().collect()) == {1: 1, 2: 1}
    totals.merge(batch_df, summed, batch_no=1)
    assert dict(totals.read().collect()) == {1: 6, 2: 6}


def test_scratch_folder_is_under_checkpoint_root_and_cleaned_up_on_exit(spark):
    with scratch_folder(spark, "test") as folder:
        assert folder.startswith(checkpoint_root(spark))
        storage.Folder(folder).write("a", b"1")
    assert storage.Folder(folder).names() == []


@pytest.mark.parametrize(
    "line_no", ["id", "least(id, 1)"], ids=["ordered", "open order"]
)
def test_large_zip_member_is_deflated_in_chunks_and_written_intact(
    spark, tmp_path, configure, line_no
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = [
        "'a.zip' as target_path",
        f"{line_no} as line_no",
        "concat('é ', id) as line",
    ]
    large_df = spark.range(40_000).selectExpr(*columns, "'large.csv' as member_name")
    small_df = spark.range(1).selectExpr(*columns, "'só.csv' as member_name")
    counts_df = write_zipped_lines(
        large_df.union(small_df).repartition(5), str(tmp_path)
    )
    assert sorted(counts_df.collect()) == [
        ("a.zip", "large.csv", 40_000),
        ("a.zip", "só.csv", 1),
    ]
    with zipfile.ZipFile(tmp_path / "a.zip") as archive:
        assert archive.testzip() is None and archive.read("só.csv").decode() == "é 0\n"
        actual = archive.read("large.csv").decode().splitlines()
        expected = [f"é {number}" for number in range(40_000)]
    assert (
        actual[0] == expected[0]
        and sorted(actual) == sorted(expected)
        and (line_no != "id" or actual == expected)
    )
    # Each independently deflated chunk ends with an empty stored block.
    chunk_sizes = [
        len(chunk)
        for chunk in (tmp_path / "a.zip").read_bytes().split(b"\x00\x00\xff\xff")
    ]
    assert max(chunk_sizes) < sum(chunk_sizes) / 3
    assert not [
        name
        for name in storage.Folder(checkpoint_root(spark)).names()
        if name.startswith("pieces")
    ]

from __future__ import annotations

import csv
import io
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, lit, nullif

from tests.awkward.files import (
    DBASE_PAYLOAD,
    SQL_DUMP,
    FIXED_WIDTH_LAYOUT,
    FIXED_WIDTH_RECORDS,
)
from tests.brute_force import formats
from tests.builders import at, build_imploded_stream
from tests.support import assert_same_rows, evaluate, collect_rows, x
from wardlake.plans.databases.extracts import table_copy, table_window_load
from wardlake.session import SPARK_ERRORS
from wardlake.sources import dbc
from wardlake.sources.database import JdbcDatabase, TimeWindow, open_database
from wardlake.sources.dbase import read_dbase_records, with_dbase_header
from wardlake.sources.delimited import Dialect, read_csv_rows, read_uniform_csv
from wardlake.sources.files import matches_glob, list_files_recursive, with_payload
from wardlake.sources.fixed_width import decode_field, read_fixed_width
from wardlake.sources.sql_dump import read_sql_dumps


def write_source_file(spark, folder, content):
    (folder / "file").write_bytes(content)
    return spark.createDataFrame(
        [(str(folder / "file"), len(content))], "location string, size_bytes long"
    )


@pytest.mark.parametrize(
    ("dialect", "options"),
    [
        (Dialect(","), {}),
        (Dialect("|"), {"delimiter": "|", "quoting": csv.QUOTE_ALL}),
        (
            Dialect(";", backslash_escapes=True),
            {"delimiter": ";", "escapechar": "\\", "doublequote": False},
        ),
    ],
)
def test_csv_round_trips_across_blocks(spark, dialect, options):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices('aé ,;|"\\\r\n', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    records.append(['"\\' * 100_000, "", ""])
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows(records)
    content = buffer.getvalue().encode()
    files_df = spark.createDataFrame(
        [("f", content)], "file_path string, payload binary"
    )
    expected = [
        {"file_path": "f", "header": records[0], "row_no": n, "cells": row}
        for n, row in enumerate(records[1:], 1)
    ]
    assert_same_rows(read_csv_rows(files_df, dialect, block_records=7), expected)

    chunks = [
        ("f", *chunk) for chunk in dialect.pieces(io.BytesIO(content), piece_bytes=999)
    ]
    assert len(chunks) > 3
    chunks_df = spark.createDataFrame(
        chunks, "file_path string, rows_before long, payload binary"
    )
    assert_same_rows(read_csv_rows(chunks_df, dialect), expected)


def test_written_lines_are_valid_csv(spark):
    records = [["a;b", 'c"d', "e\nf", " g "], [""], [None, ""]]
    lines = evaluate(spark, Dialect(";").line(x()), records, "array<string>")
    assert list(csv.reader(io.StringIO("\n".join(lines)), delimiter=";")) == [
        records[0],
        [""],
        ["", ""],
    ]


def test_uniform_csv_preserves_empty_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text('sku;nota\n007;\nNA;"a\\"\nb"\n')
    df = read_uniform_csv(spark, str(tmp_path), Dialect(";", backslash_escapes=True))
    assert sorted(df.collect()) == [("007", ""), ("NA", 'a"\nb')]


@pytest.mark.parametrize("block_bytes", [1, 60, 10**6])
def test_reads_fixed_width_file_with_any_block_size(spark, tmp_path, block_bytes):
    content = random.Random(5).randbytes(28 * 200) + FIXED_WIDTH_RECORDS
    files_df = write_source_file(spark, tmp_path, content).withColumn(
        "layout_file", lit(FIXED_WIDTH_LAYOUT)
    )
    expected = [
        {"record_no": n, "fields": row}
        for n, row in enumerate(
            formats.parse_fixed_width_records(content, FIXED_WIDTH_LAYOUT), 1
        )
    ]
    assert_same_rows(read_fixed_width(files_df, block_bytes), expected)


@pytest.mark.parametrize("block_bytes", [1, 2, 17, 100, 10**6])
def test_reads_sql_dump_with_any_block_size(spark, tmp_path, block_bytes):
    parsed_df = read_sql_dumps(
        write_source_file(spark, tmp_path, SQL_DUMP),
        ["evolucao", "receita", "cirurgia"],
        block_bytes,
    )
    statements = collect_rows(parsed_df.select("source_table", "fields"))
    expected = [
        {"source_table": table, "fields": fields}
        for table, fields in formats.parse_dump_rows(SQL_DUMP)
    ]
    assert_same_rows(
        statements, expected + [{"source_table": "receita", "fields": None}] * 4
    )


def test_sql_dump_statement_can_span_many_blocks(spark, tmp_path):
    dump = (
        b"INSERT INTO t (a, b) VALUES ('"
        + b"it''s, (\\n\n" * 50_000
        + b"', 1);\nINSERT INTO t (a) VALUES (2);"
    )
    parsed_df = read_sql_dumps(write_source_file(spark, tmp_path, dump), ["t"], 10_000)
    assert_same_rows(
        parsed_df.select("fields"),
        [{"fields": fields} for _, fields in formats.parse_dump_rows(dump, ["t"])],
    )


def test_sql_dump_supports_deeply_nested_parentheses(spark, tmp_path):
    nested_expr = "f(" * 200 + "'),', 1" + ")" * 200
    value_lists = [
        f"{nested_expr}, 'é'",
        f"{nested_expr[:-1]}, 2",
        f"{nested_expr}), 2",
        f"(({nested_expr})), 2), (3, 4",
    ]
    dump = "".join(
        f"INSERT INTO t (a, b) VALUES ({values});\n" for values in value_lists
    ).encode()
    parsed_df = read_sql_dumps(write_source_file(spark, tmp_path, dump), ["t"]).select(
        "fields"
    )
    assert_same_rows(
        parsed_df, [{"fields": {"a": nested_expr, "b": "é"}}] + [{"fields": None}] * 3
    )


def test_integer_fields_are_exact_at_any_width(spark):
    rng = random.Random(3)
    fields = [
        fill * width for width in (9, 16, 32) for fill in (b"\0", b"\x99", b"\xff")
    ]
    fields += [rng.randbytes(width) for width in range(70)] + [
        (10**power).to_bytes(40) for power in range(90)
    ]
    decoded = evaluate(spark, decode_field(x(), lit("J")), fields, "binary")
    assert decoded == [str(int.from_bytes(field)) for field in fields]


def test_csv_export_read_infers_types_and_preserves_local_time(spark, tmp_path):
    (tmp_path / "beds.csv").write_text(
        "id;created_at\n1;2026-02-01 10:00:00\n2;2026-02-09 23:30:00\n"
    )
    window = TimeWindow("created_at", at("2026-02-09"), at("2026-02-10"))
    df = open_database(spark, str(tmp_path)).read("beds", window)
    assert df.collect() == [(2, at("2026-02-09 23:30"))]


def test_dbase_blocks_preserve_record_numbers(spark):
    files_df = spark.createDataFrame(
        [("f", DBASE_PAYLOAD)], "file_path string, payload binary"
    )
    expected = [
        {"file_path": "f", "record_no": record_no, "fields": fields}
        for record_no, fields in formats.parse_dbase_records(DBASE_PAYLOAD)
    ]
    assert_same_rows(
        read_dbase_records(with_dbase_header(files_df), block_records=5), expected
    )


def decompress(compressed: bytes) -> bytes:
    return b"".join(dbc.decompress_imploded(io.BytesIO(compressed), chunk_bytes=3))


@pytest.mark.parametrize(
    ("window_bits", "copy", "length", "distance"),
    [
        # Hand-encoded back-references: flag bit 1, length code and extra bits, distance high-bits code, then low bits.
        (4, "1 11 11 1000", 3, 2),
        (4, "1 101 1011 01", 2, 7),
        (4, "1 100 00000000 1111", 4, 1024),
        (5, "1 011 1010 10100", 5, 70),
        (5, "1 0011 00000000 11111", 8, 2048),
        (6, "1 00100 1 10011 000001", 11, 225),
        (6, "1 00010 101 011111 000000", 21, 449),
        (6, "1 0000001 0000001 0100001 100000", 200, 1410),
        (6, "1 0000000 01111111 00001111 000000", 518, 3073),
        (6, "1 0101 00000000 111111", 6, 4096),
    ],
)
def test_implode_back_references_decode_for_each_window_size(
    window_bits, copy, length, distance
):
    prefix = random.Random(8).randbytes(5000)
    literals = "".join("0" + f"{byte:08b}"[::-1] for byte in prefix)
    assert (
        decompress(build_imploded_stream(window_bits, literals + copy))
        == prefix + (prefix[-distance:] * length)[:length]
    )


def test_decompresses_published_implode_example_and_rejects_corrupt_input():
    example = bytes.fromhex("00048224258f807f")
    assert decompress(example) == b"AIAIAIAIAIAIA"
    for corrupt_input in (b"", example[:5], b"\x02\x04", example[:2] + b"\xff" * 3):
        with pytest.raises(ValueError):
            decompress(corrupt_input)


def test_implode_huffman_codes_are_complete():
    for code_lengths in (
        dbc.LENGTH_BITS,
        dbc.DISTANCE_BITS,
        dbc.get_literal_code_lengths(),
    ):
        assert sum(2**-length for length in code_lengths) == 1
    assert dbc.LENGTH_BASES[-1] + 255 == dbc.END_LENGTH


def test_folders_are_listed_with_relative_paths(spark, tmp_path):
    (tmp_path / "a ç").mkdir()
    (tmp_path / "a ç" / "100%.csv").write_text("x")
    (tmp_path / "other.txt").write_text("y")
    files_df = with_payload(list_files_recursive(spark, str(tmp_path), "a ç")).select(
        "file_path", "size_bytes", "payload"
    )
    assert files_df.collect() == [("a ç/100%.csv", 1, b"x")]


def test_glob_treats_only_asterisk_and_question_mark_as_wildcards(spark):
    paths = ["d/a_1%.csv", "d/ab1%.csv", "a_1x.csv"]
    assert evaluate(spark, matches_glob(x(), "*_?%.csv"), paths) == [True, False, False]


def test_time_window_defaults_to_one_week_and_since_overrides_start():
    now = at("2026-02-10 18:00")
    assert TimeWindow.resolve("t", now) == TimeWindow("t", now - timedelta(days=7), now)
    assert TimeWindow.resolve(
        "t", now, start=at("2020-01-01"), since="D-3"
    ).start == at("2026-02-07")
    with pytest.raises(ValueError):
        TimeWindow.resolve("t", now, start=at("2027-01-01"))


@pytest.fixture(scope="module")
def jdbc_url(spark) -> str:
    """Create an in-memory Derby database in the test JVM with ten days of hourly rows plus one null-timestamp row."""
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    url = "jdbc:derby:memory:source;create=true"
    created_at = expr(
        "if(id < 240, timestamp_ntz '2026-02-01' + interval 1 hour * id, null)"
    )
    spark.range(241).select(
        nullif("id", lit(5)).alias("ID"), created_at.alias("CREATED_AT")
    ).write.jdbc(url, "visits")
    return url


def test_partitioned_jdbc_window_read_has_no_gaps_or_duplicates(spark, jdbc_url):
    window = TimeWindow("created_at", at("2026-02-02"), at("2026-02-04"))
    df = JdbcDatabase(spark, jdbc_url, batches=6).read("visits", window)
    assert df.rdd.getNumPartitions() == 6
    assert sorted(row.ID for row in df.collect()) == list(range(24, 73))


def test_full_jdbc_read_is_partitioned_by_key_range(spark, jdbc_url):
    df = JdbcDatabase(spark, jdbc_url, batches=4, split_column="id").read("visits")
    assert (df.rdd.getNumPartitions(), df.count()) == (4, 241)


def test_job_reads_jdbc_source_with_session_properties(spark, jdbc_url, configure):
    configure({"spark.wardlake.jdbc.user": "APP"})
    assert open_database(spark, jdbc_url).properties == {"user": "APP"}
    assert table_window_load(spark, jdbc_url, table="visits", since="D-0").count() == 19


def test_source_failure_mid_read_preserves_previous_copy(spark, jdbc_url, run):
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        jdbc_url
    ).createStatement()
    statement.execute("CREATE VIEW shares AS SELECT id FROM visits")
    table_copy(spark, jdbc_url, run, schema="app", table="shares")
    statement.execute("DROP VIEW shares")
    statement.execute("CREATE VIEW shares AS SELECT 1 / (id - 200) AS id FROM visits")
    with pytest.raises(SPARK_ERRORS):
        table_copy(spark, jdbc_url, run, schema="app", table="shares")
    assert run.table("databases", "app__shares").read().count() == 241

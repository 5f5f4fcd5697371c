from __future__ import annotations

import csv
import hashlib
import os
import re
from datetime import date
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward.files import DBASE_PAYLOAD, LANDED_FILES, POSITION_HEADER
from tests.brute_force.files import find_landed_files
from tests.brute_force.formats import (
    parse_dbase_records,
    parse_dump_rows,
    split_sql_statements,
)
from tests.builders import (
    at,
    build_dbase_file,
    build_imploded_stream,
    landed,
    build_zip,
)
from tests.support import assert_same_rows, collect_rows, write_tables, read_output_rows
from wardlake.catalog import JOBS
from wardlake.plans.files import drive, hospital_backups, stock
from wardlake.plans.files.card_extracts import lenient_csv_scan
from wardlake.plans.files.database_backups import restore_plan
from wardlake.plans.files.dbase import dbc_to_csv, dbf_to_csv
from wardlake.plans.files.drive import drive_files_migrate
from wardlake.plans.files.hospital_backups import (
    legacy_dump_load,
    legacy_records_load,
    monthly_backups_load,
)
from wardlake.plans.files.inventory import file_inventory, files_partition_by_name
from wardlake.plans.files.recipients import recipients_routing
from wardlake.plans.files.registry import registry_export_load
from wardlake.plans.files.rosters import roster_export_load
from wardlake.plans.files.sheets import sheets_load
from wardlake.plans.monitoring import build_logs
from wardlake.sources import dbc, delimited


@pytest.fixture(scope="module")
def folder_of_files(tmp_path_factory) -> Path:
    """Write the edge-case files, plus empty and hidden ones, both as files on disk and as a table."""
    extra_files = {
        "drive/empty.txt": "",
        "drive/_notes.txt": "1",
        "drive/.profile": "2",
        "drive/_old/.x/a.txt": "3",
    }
    files = [file for file in LANDED_FILES if file["payload"] is not None] + [
        landed(*file) for file in extra_files.items()
    ]
    root = tmp_path_factory.mktemp("files")
    for file in files:
        path = root / "real/landed_files" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["payload"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
    write_tables(root / "table", landed_files=files)
    return root


@pytest.mark.parametrize(
    "job",
    [
        "file_inventory",
        "files_partition_by_name",
        "sql_dump_scan",
        "latest_backups_load",
        "drive_files_migrate",
        "stock_position_load",
        "record_fields_profile",
    ],
)
def test_file_source_matches_table_source(spark, folder_of_files, job):
    expected = brute_force.expected_rows(job, f"{folder_of_files}/table")
    assert_same_rows(JOBS[job](spark, f"{folder_of_files}/real"), expected)


@pytest.mark.parametrize(
    "job",
    [
        "stock_snapshot_check",
        "stock_movements_load",
        "roster_export_load",
        "lenient_csv_scan",
        "drive_files_migrate",
        "legacy_records_load",
        "legacy_dump_load",
        "fixed_width_scan",
        "build_log_records",
        "build_log_digest",
        "dbf_to_csv",
        "sheets_load",
        "recipients_routing",
        "column_names_clean",
    ],
)
def test_oversized_files_and_archive_members_match_reference(
    spark, folder_of_files, monkeypatch, configure, job
):
    configure({"spark.sql.sources.binaryFile.maxLength": "1"})
    monkeypatch.setattr(build_logs, "PIECE_BYTES", 7)
    monkeypatch.setattr(delimited, "HEADER_BYTES", 7)
    monkeypatch.setattr(delimited, "PIECE_BYTES", 7)
    monkeypatch.setattr(drive, "INLINE_BYTES", 0)
    monkeypatch.setattr(hospital_backups, "INLINE_BYTES", 0)
    assert_same_rows(
        JOBS[job](spark, f"{folder_of_files}/real"),
        brute_force.JOBS[job](f"{folder_of_files}/table"),
    )


@pytest.mark.parametrize(
    ("job", "options", "column", "loaded"),
    [
        (
            "roster_export_load",
            {"files": "*/b.csv", "since": "2026-02-05"},
            "file_path",
            {"roster/c1/b.csv"},
        ),
        ("registry_export_load", {"since": "2026-02-06"}, "file_path", set()),
        ("sheets_load", {"pattern": "b 1/uma*"}, "sheet", {"uma coluna"}),
        ("legacy_dump_load", {"archives": "*/2026-01/*"}, "cnes", {"12"}),
        ("latest_backups_load", {"skip": ["12-sql", "11-sql"]}, "cnes", {"11", "13"}),
        ("stock_movements_load", {"profiles": ["pedidos"]}, "profile", {"pedidos"}),
    ],
)
def test_load_options_filter_input_files(
    spark, awkward_dir, job, options, column, loaded
):
    assert {
        row[column] for row in JOBS[job](spark, awkward_dir, **options).collect()
    } == loaded


def make_stock_snapshot(depot: str, day: str, volume: str = "1") -> dict:
    return landed(
        f"stock/{depot}/posicao_{day}.csv",
        f"{POSITION_HEADER}sku;x;{volume};1;1;1;1;{day};;\n",
    )


def test_stock_load_overwrites_only_depots_with_valid_files(spark, tmp_path, run):
    first_batch = [
        make_stock_snapshot(depot, "2026-01-01")
        for depot in ("renewed", "rejected", "silent")
    ]
    second_batch = [
        make_stock_snapshot("renewed", "2026-02-01"),
        make_stock_snapshot("rejected", "2026-02-01", volume="n/d"),
    ]
    for i, files in enumerate((first_batch, second_batch)):
        stock.stock_position_load(
            spark, write_tables(tmp_path / str(i), landed_files=files), run
        )
    staged_df = stock.get_stock_table(run, "posicao").read_text(
        [*stock.get_staged_columns("posicao"), "data_particao"]
    )
    assert sorted(staged_df.select("depot", "data_particao").collect()) == [
        ("rejected", "2026-01-01"),
        ("renewed", "2026-02-01"),
        ("silent", "2026-01-01"),
    ]
    assert read_output_rows(
        run, "logs", "stock_rejected_files", "depot", "rejection"
    ) == [("rejected", "invalid number in volume")]


def test_stock_load_can_empty_a_depot_without_rewriting_others(spark, tmp_path, run):
    first_batch = [make_stock_snapshot(depot, "2026-01-01") for depot in ("a b", "a_b")]
    only_subtotals = landed(
        "stock/a b/posicao_2026-02-01.csv",
        f"{POSITION_HEADER};x;1;1;1;1;1;2026-02-01;;\n",
    )
    table = stock.get_stock_table(run, "posicao")
    files = []
    for i, exports in enumerate((first_batch, [only_subtotals])):
        stock.stock_position_load(
            spark, write_tables(tmp_path / str(i), landed_files=exports), run
        )
        files.append(set(table.read().inputFiles()))
    assert [row.depot for row in table.read().collect()] == ["a_b"]
    assert files[1] < files[0]


def test_roster_load_supports_wide_schemas(spark, tmp_path, run):
    columns = [*(f"c{i}" for i in range(1005)), "situacao"]
    roster = landed("roster/c/a.csv", f"{';'.join(columns)}\n{';'.join(columns)}\n")
    roster_export_load(
        spark, write_tables(tmp_path / "raw", landed_files=[roster]), run
    )
    assert read_output_rows(run, "rosters", "escala", *columns) == [tuple(columns)]


def test_types_are_inferred_from_all_cells_and_merged_across_files(spark, tmp_path):
    first_csv = f"a;b;c;d;e;f\n +007 ;{2**63};1;TRUE;-nan;1,5\n-{2**63};1;NA;None;\n"
    files = [
        landed("roster/c/1.csv", first_csv),
        landed("roster/c/2.csv", "a;b;d;e\n.5e-3;1.;false;true\n"),
    ]
    data_dir = write_tables(tmp_path, landed_files=files)
    inferred = collect_rows(JOBS["csv_types_infer"](spark, data_dir))
    assert_same_rows(inferred, brute_force.JOBS["csv_types_infer"](data_dir))
    expected = dict.fromkeys("abc", "double") | {
        "d": "boolean",
        "e": "string",
        "f": "string",
    }
    assert {row["column_name"]: row["table_type"] for row in inferred} == expected


def test_cells_without_a_column_name_are_logged(spark, tmp_path, run):
    files = [
        landed("roster/c/a.csv", "a;;b\n1;;2\n1;lost;2;;more\n"),
        landed("sheets/book/one.csv", "a\n1\n2,more\n"),
        landed("registry/r/x.zip", build_zip({"t.csv": "a\n1,more\n"})),
    ]
    data_dir = write_tables(tmp_path / "raw", landed_files=files)
    for job in (roster_export_load, sheets_load, registry_export_load):
        job(spark, data_dir, run)
    assert read_output_rows(
        run, "logs", "roster_unnamed_cells", "row_no", "unnamed_cells"
    ) == [(2, {2: "lost", 5: "more"})]
    assert read_output_rows(
        run, "logs", "sheets_unnamed_cells", "row_no", "unnamed_cells"
    ) == [(2, {2: "more"})]
    assert read_output_rows(
        run, "logs", "registry_unnamed_cells", "row_no", "unnamed_cells"
    ) == [("1", '{"2":"more"}')]


def test_roster_load_merges_schemas_across_files(spark, awkward_dir, run):
    roster_export_load(spark, awkward_dir, run)
    staged = read_output_rows(
        run, "rosters", "escala", "cod_escala", "situacao_1", "vagas_1a_vez"
    )
    assert {("01", "y", ""), ("01", "", "3")} <= set(staged)


def test_rejected_sheet_does_not_overwrite_existing_table(spark, tmp_path, run, lake):
    for i, (first_csv, second_csv) in enumerate(
        [("A,B\n1,2\n3,4", "A\n1"), ("Ç\n5;6", "A,a\n1,2")]
    ):
        files = [
            landed("sheets/book/one.csv", first_csv),
            landed("sheets/book/other.csv", second_csv),
        ]
        sheets_load(spark, write_tables(tmp_path / str(i), landed_files=files), run)
    assert (lake / "sheets/book/one/data.csv").read_text() == 'c\n"5;6"\n'
    assert (lake / "sheets/book/other/data.csv").read_text() == "a\n1\n"
    assert read_output_rows(run, "logs", "sheets_refused", "sheet", "refusal") == [
        ("other", "clashing column names")
    ]


def test_empty_recipient_lists_are_errors_unless_overridden(spark, awkward_dir, run):
    recipients_routing(spark, awkward_dir, run)
    assert read_output_rows(run, "logs", "recipient_errors", "book", "error_mode") == [
        ("b2", False),
        ("b2", True),
    ]
    # Dummy email address.
    overridden = recipients_routing(
        spark, awkward_dir, override=[" me@x.example ", "nobody"]
    ).collect()
    recipient_lists = [
        (row.to_addresses, row.bcc_addresses, row.usable) for row in overridden
    ]
    assert recipient_lists == [(["me@x.example"], [], True)] * 4


def test_malformed_lines_are_logged_in_full(spark, awkward_dir, run):
    lenient_csv_scan(spark, awkward_dir, run)
    assert read_output_rows(
        run, "logs", "extract_bad_lines", "row_no", "bad_cells"
    ) == [(2, ["2", "b", "c", ""]), (4, [*"1234"])]


def test_reference_date_overrides_date_in_archive_name(spark, awkward_dir, run):
    registry_export_load(spark, awkward_dir, run)
    assert read_output_rows(
        run, "logs", "registry_unreadable_archives", "file_path"
    ) == [("registry/r3/cortado.zip",)]
    reloaded_df = registry_export_load(
        spark, awkward_dir, run.at(run.now), archives="*/CAD*", reference_date="2020"
    )
    assert (
        reloaded_df.select("target_table", "data_particao").collect()
        == [("Vinculos_01", date(2020, 1, 1))] * 2
    )


def test_dbf_to_csv_writes_one_csv_per_file_in_record_order(
    spark, awkward_dir, run, lake
):
    dbf_to_csv(spark, awkward_dir, run)
    assert sorted(path.name for path in (lake / "files/dbf/f1").iterdir()) == [
        "A.csv",
        "A.dbf.csv",
    ]
    with (lake / "files/dbf/f1/A.csv").open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.DictReader(csv_file)) == [
            fields for _, fields in parse_dbase_records(DBASE_PAYLOAD)
        ]
    errors = dict(
        read_output_rows(run, "logs", "dbase_problems", "file_path", "problem")
    )
    assert (
        errors.pop("dbf/f1/A.dbf") == "cut short"
        and list(errors.values()) == ["unreadable header"] * 3
    )


def test_compressed_dbase_files_are_converted(spark, tmp_path, run, lake):
    header = build_dbase_file([("SIGLA", "C", 3)], [[" ", ""]] * 3)[:65]
    compressed = header + bytes(4) + bytes.fromhex("00048224258f807f")
    files = [landed("dbc/good.DBC", compressed), landed("dbc/cut.dbc", compressed[:-3])]
    dbc_to_csv(spark, write_tables(tmp_path / "raw", landed_files=files), run)
    assert (lake / "files/dbc/good.csv").read_text() == "SIGLA\nIAI\nIAI\nIAI\n"
    assert read_output_rows(run, "logs", "dbase_problems", "file_path") == [
        ("dbc/cut.dbc",)
    ]


def test_large_compressed_file_spills_to_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dbc, "CHUNK_BYTES", 1000)
    uncompressed = build_dbase_file(
        [("N", "N", 9)], [[" ", str(i)] for i in range(12_000)]
    )
    literals = "".join("0" + f"{byte:08b}"[::-1] for byte in uncompressed[65:])
    files = [
        landed(
            "dbc/large.dbc",
            uncompressed[:65] + bytes(4) + build_imploded_stream(6, literals),
        )
    ]
    expected = [
        {"record_no": record_no, "fields": fields}
        for record_no, fields in parse_dbase_records(uncompressed)
    ]
    assert_same_rows(
        dbc_to_csv(spark, write_tables(tmp_path, landed_files=files)).drop("file_path"),
        expected,
    )


def test_statements_for_selected_tables_are_parsed_or_rejected(spark, data_dir):
    insert_pattern = (
        r"(?i:insert\s+into)\s*`?(?:public\.)?(evolucao|receita|cirurgia)[`\s(]"
    )
    expected = [
        {
            "file_path": path,
            "source_table": match[1],
            "statement": statement.rstrip("; "),
        }
        for path, payload in find_landed_files(
            data_dir, r"unpacked/[^/]+/hospital\.sql"
        )
        for statement in filter(None, split_sql_statements((payload or b"").decode()))
        if (match := re.match(insert_pattern, statement))
        and not any(parse_dump_rows(statement.encode()))
    ]
    assert expected
    assert_same_rows(
        hospital_backups.dump_rejected_statements(spark, data_dir).drop("problem"),
        expected,
    )


def test_backup_errors_are_logged(spark, awkward_dir, run):
    legacy_records_load(spark, awkward_dir, run)
    assert read_output_rows(
        run, "logs", "openbase_backup_problems", "target_table", "problem"
    ) == [("censo", "no layout")]
    legacy_dump_load(spark, awkward_dir, run)
    errors = {
        error.split(":")[0]
        for (error,) in read_output_rows(
            run, "logs", "postgres_backup_problems", "problem"
        )
    }
    assert {
        "EOFError",
        "no content",
        "none of the wanted members",
        "values do not match columns",
    } < errors


def test_monthly_backup_load_uses_previous_month_through_day_six(
    spark, awkward_dir, run
):
    loaded_df = monthly_backups_load(spark, awkward_dir, run.at(at("2026-02-06 23:00")))
    assert {row.folder for row in loaded_df.collect()} == {"2026-01"}


def test_migrated_files_are_stored_byte_for_byte_and_logged(
    spark, awkward_dir, run, lake
):
    results = collect_rows(drive_files_migrate(spark, awkward_dir, run))
    copied_paths = (path for path in (lake / "drive").rglob("*") if path.is_file())
    checksums = {
        str(path.relative_to(lake / "drive")): hashlib.sha256(
            path.read_bytes()
        ).hexdigest()
        for path in copied_paths
    }
    assert checksums == {
        row["target_path"]: row["sha256"]
        for row in results
        if row["status"] == "success"
    }
    log_rows = read_output_rows(
        run, "logs", "drive_migration", "status", "error_message"
    )
    assert len(log_rows) == len(results) and all(
        (status == "failed") == bool(error) for status, error in log_rows
    )


def test_partitioning_keeps_files_with_duplicate_names(spark, tmp_path, run, lake):
    files = [
        landed("a/2026-01-05/x.csv", "1"),
        landed("b/2026-01-05/x.csv", "2"),
        landed("c/x.csv", "3"),
    ]
    data_dir = write_tables(tmp_path / "raw", landed_files=files)
    files_partition_by_name(spark, data_dir, run, levels=["month"])
    partition_dir = lake / "partitioned/month/ano_particao=2026/mes_particao=01"
    assert sorted(path.read_text() for path in partition_dir.iterdir()) == [*"12"]
    assert read_output_rows(run, "logs", "files_not_placed", "file_path") == [
        ("c/x.csv",)
    ]
    daily_df = files_partition_by_name(spark, data_dir, levels=["day"], day="D-1")
    assert {row.partition_folder[-10:] for row in daily_df.collect()} == {"2026-02-09"}


def test_partitioning_handles_max_length_file_names(spark, tmp_path):
    files = [landed(f"2026-01-05/{stem}.csv", "1") for stem in ("n" * 251, "ç" * 125)]
    result_df = files_partition_by_name(
        spark, write_tables(tmp_path, landed_files=files)
    )
    assert [row.placed for row in result_df.collect()] == [True] * 4


def test_inventory_filters_by_folder_pattern_and_date_range(spark, awkward_dir):
    inventory_df = file_inventory(
        spark,
        awkward_dir,
        folder="mysql/",
        pattern="*_b.sql.gz",
        first="2025-11-11",
        last="2025-11-11",
    )
    assert sorted(row.folder for row in inventory_df.collect()) == ["daily", "weekly"]


def test_backups_with_invalid_names_are_logged(spark, awkward_dir, run):
    restore_plan(spark, awkward_dir, run)
    assert read_output_rows(run, "logs", "restore_invalid_names", "backup_type") == [
        ("units",),
        ("vaccine",),
    ]
    assert read_output_rows(run, "logs", "restore_plan", "load_id") == [(run.id,)] * 3


@pytest.mark.parametrize("job", ["stock_position_load", "latest_backups_load"])
def test_path_filter_is_pushed_down_to_payload_scan(
    spark, awkward_dir, executed_plans, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    JOBS[job](spark, awkward_dir)
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(file_path.*ReadSchema: .*payload",
        "".join(executed_plans),
    )

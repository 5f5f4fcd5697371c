"""File loads are idempotent across redeliveries. All corrupt data here is synthetic."""

from __future__ import annotations

import itertools
import json
import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.brute_force.files import find_landed_files
from tests.brute_force.formats import parse_csv, unzip
from tests.builders import landed, build_zip
from tests.support import write_tables
from tests.test_versions import SimulatedCrash, list_data_files
from wardlake.plans.databases.compaction import compact_table
from wardlake.plans.files import loose_exports
from wardlake.plans.files.loose_exports import csv_files_load
from wardlake.sinks.by_file import FileChangedError
from wardlake.sinks.tables import Table
from wardlake.sinks.versions import ConcurrentWriteError
from wardlake.sources import delimited
from wardlake.storage import Folder

A = "a 2026-01-01.csv"
B = "b_2026-01-01.CSV"
C = "ç_2026-01-02.csv"


class DeliverySimulator:
    """Simulates delivering and loading files with a single column, ``n``."""

    def __init__(self, run, folder, as_rows=True):
        self.run = run
        self.folder = folder
        self.as_rows = as_rows
        self.files = {}
        self.table = run.table("deliveries", "numbers")
        self.minutes = itertools.count()

    def deliver(self, files):
        modified_at = f"2026-02-05 12:{next(self.minutes):02d}"
        self.files |= {
            name: landed(f"exports/{name}", content, modified_at)
            for name, content in files.items()
        }
        if self.as_rows:
            write_tables(self.folder, landed_files=self.files.values())
            return
        for file in self.files.values():
            landing_zone = Folder(f"{self.folder}/landed_files")
            mtime = file["modified_at"].timestamp()
            landing_zone.write(file["file_path"], file["payload"])
            os.utime(landing_zone.location(file["file_path"]), (mtime, mtime))

    def load(self, files=None, **options):
        if files:
            self.deliver(files)
        results_df = csv_files_load(
            self.run.spark, str(self.folder), self.run, table="numbers", **options
        )
        return {
            row.file_path.removeprefix("exports/"): row[1:4]
            for row in results_df.collect()
        }

    def numbers(self):
        return sorted(
            int(json.loads(row.json)["n"])
            for row in self.table.read_text(["json"]).collect()
        )


@pytest.fixture
def sender(run, tmp_path):
    return DeliverySimulator(run, tmp_path / "data")


@pytest.mark.parametrize("as_rows", [True, False], ids=["rows", "storage"])
def test_only_new_and_changed_files_are_written(run, tmp_path, as_rows):
    sender = DeliverySimulator(run, tmp_path / "data", as_rows)
    undated_file = "2026-02-30.csv"
    assert sender.load(
        {A: "n\n1\n1", B: "n\n2", C: "n\n3", undated_file: "n\n4", "none.csv": ""}
    )[A] == ("added", 0, 2)
    untouched_files = list_data_files(sender.table, "01-02")
    assert sender.load({A: "n\n5\n6", undated_file: "n\n", "new.csv": "x,n\n0,7"}) == {
        A: ("replaced", 2, 2),
        B: ("unchanged", 1, 1),
        C: ("unchanged", 1, 1),
        undated_file: ("replaced", 1, 0),
        "new.csv": ("added", 0, 1),
        "none.csv": ("empty", 0, 0),
    }
    assert {action for action, *_ in sender.load().values()} == {"unchanged", "empty"}
    assert sender.numbers() == [2, 3, 5, 6, 7] and sender.table.history.numbers() == [
        0,
        1,
        2,
    ]
    assert list_data_files(sender.table, "01-02") == untouched_files


def test_if_changed_option_skips_file_or_fails_load(sender):
    sender.load({A: "n\n1"})
    with pytest.raises(FileChangedError, match=A):
        sender.load({A: "n\n2", B: "n\n3"}, if_changed="fail")
    assert sender.load(if_changed="skip") == {A: ("skipped", 1, 1), B: ("added", 0, 1)}
    assert sender.numbers() == [1, 3]


def test_unreadable_redelivery_preserves_existing_rows(sender):
    sender.load(
        {
            A: "n\n1",
            "all.zip": build_zip(
                {"x.csv": "n\n2", "y.Csv": "n\n3", "notes.txt": "n\n9"}
            ),
        }
    )
    corrected_zip = build_zip({"x.csv": "n\n4"})
    assert sender.load({A: None, "all.zip": corrected_zip[:-9]}) == {
        A: ("failed", 1, 1),
        "all.zip": ("failed", 2, 2),
    }
    assert sender.numbers() == [1, 2, 3] and sender.run.problems == [
        ("export_files", 2)
    ]
    assert sender.load({"all.zip": corrected_zip})["all.zip"] == (
        "replaced",
        2,
        1,
    ) and sender.numbers() == [1, 4]


def test_file_tracking_survives_compaction_and_restore(sender):
    sender.load({A: "n\n1"})
    sender.load({B: "n\n2"})
    assert compact_table(sender.table)[0].rewritten
    assert sender.load({A: "n\n3"})[B] == ("unchanged", 1, 1) and sender.numbers() == [
        2,
        3,
    ]
    sender.table.history.restore(1)
    assert sender.load() == {
        A: ("replaced", 1, 1),
        B: ("added", 0, 1),
    } and sender.numbers() == [2, 3]


def test_load_can_be_retried_after_crash_at_any_write(sender, monkeypatch):
    sender.load({A: "n\n1", B: "n\n2"})
    sender.deliver({A: "n\n3", C: "n\n4"})
    original_save = DataFrameWriter.save
    snapshots = []

    def save_then_crash(*args, **kwargs):
        original_save(*args, **kwargs)
        if next(write_counter) == crash_index:
            raise SimulatedCrash

    for crash_index in range(3):
        write_counter = itertools.count()
        with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
            patched.setattr(DataFrameWriter, "save", save_then_crash)
            sender.load()
        snapshots.append(sender.numbers())
    assert snapshots == [[1, 2], [1, 2], [2, 3, 4]]


def test_concurrent_loads_do_not_duplicate_file(sender, monkeypatch):
    def swap_after_concurrent_load(*args, **kwargs):
        monkeypatch.undo()
        sender.load()
        Table.swap(*args, **kwargs)

    monkeypatch.setattr(Table, "swap", swap_after_concurrent_load)
    with pytest.raises(ConcurrentWriteError):
        sender.load({A: "n\n1"})
    assert sender.numbers() == [1]


def test_split_files_and_zip_members_preserve_row_numbers(run, tmp_path, monkeypatch):
    for module in (delimited, loose_exports):
        monkeypatch.setattr(module, "PIECE_BYTES", 200)
    sender = DeliverySimulator(run, tmp_path / "data", as_rows=False)
    content = "n;note\n" + "".join(
        f'{number};"a\n{number};b";extra\n' for number in range(1, 101)
    )
    sender.load({A: content, "all.zip": build_zip({"x.csv": content})}, separator=";")
    assert sorted(
        sender.table.read_text(
            ["member_name", "row_no", "json", "unnamed_cells"]
        ).collect()
    ) == sorted(
        (
            member,
            str(number),
            f'{{"n":"{number}","note":"a\\n{number};b"}}',
            '{"3":"extra"}',
        )
        for member in ("", "x.csv")
        for number in range(1, 101)
    )


def test_landed_archive_row_counts_match_csv_members(spark, sample_dir, run):
    def count_csv_rows(members):
        return sum(
            len(parse_csv(content, ",")[1])
            for name, content in members
            if name.lower().endswith(".csv")
        )

    expected = {
        path: count_csv_rows(unzip(payload) or ())
        for path, payload in find_landed_files(sample_dir, r"registry/.*\.zip")
    }
    results_df = csv_files_load(
        spark, sample_dir, run, table="registry", folder="registry/", files="*.zip"
    )
    assert (
        any(expected.values())
        and dict(results_df.select("file_path", "rows_after").collect()) == expected
    )

from __future__ import annotations

from collections import Counter
from datetime import date

from tests import awkward
from tests.support import (
    assert_same_rows,
    read_daily_document,
    read_rows,
    collect_rows,
    write_tables,
    read_output_rows,
)
from wardlake.plans.gazette.city import city_gazette_load
from wardlake.plans.gazette.court import court_cases_load
from wardlake.plans.gazette.digest import (
    BOTH_FAILED_HTML,
    NO_ENTRIES_HTML,
    gazette_digest,
)
from wardlake.plans.gazette.federal import federal_gazette_load
from wardlake.plans.gazette.folder_model import digest_folder_suggest
from wardlake.plans.gazette.from_sources import gazette_digest_from_sources


def read_ledger(run):
    rows = read_output_rows(
        run,
        "gazette",
        "status_ledger",
        "data_publicacao",
        "tipo_diario",
        "extracao_sucesso",
    )
    return sorted(
        (day.day, gazette_type, success) for day, gazette_type, success in rows
    )


def test_city_load_writes_one_ledger_row_per_requested_day(spark, awkward_dir, run):
    loaded_df = city_gazette_load(
        spark, awkward_dir, run, days=["2026-02-02", "2026-02-03", "D-0"]
    )
    assert {row.do_data.day for row in loaded_df.collect()} == {2}
    assert read_ledger(run) == [
        (2, "dorj", True),
        (3, "dorj", False),
        (10, "dorj", False),
    ]


def test_federal_load_marks_day_successful_if_any_act_was_loaded(
    spark, awkward_dir, run
):
    federal_gazette_load(spark, awkward_dir, run)
    assert read_ledger(run) == [(2, "dou-api", True), (3, "dou-api", False)]
    assert (
        len(read_output_rows(run, "logs", "federal_gazette_problems", "problem")) == 4
    )
    assert (
        sum(
            'class="assina"' in html
            for (html,) in read_output_rows(run, "gazette", "federal", "html")
        )
        == 2
    )


def test_writes_digest_or_notice_for_each_day(spark, awkward_dir, run, lake):
    items = collect_rows(
        gazette_digest(spark, awkward_dir, run).orderBy("heading", "position")
    )
    documents = {
        day: read_daily_document(lake / "reports/gazette_digest", f"2026-02-0{day}")
        for day in (2, 3, 4, 6)
    }
    offsets = [
        documents[2].index(f"<li>{item['item_html']}</li>")
        for item in items
        if item["data_publicacao"].day == 2
    ]
    assert (
        offsets == sorted(offsets)
        and documents[2].startswith("<h1>")
        and "class=" not in documents[2]
    )
    assert documents[2].count("<ul>") == documents[2].count("</ul>") == 3
    assert (
        "Diário Oficial do Município não pôde" in documents[3]
        and "<li>" in documents[3]
    )
    assert BOTH_FAILED_HTML in documents[4] and NO_ENTRIES_HTML in documents[6]


def test_only_cited_cases_are_staged_and_a_rerun_reuses_them(
    spark, awkward_dir, tmp_path, run
):
    expected = collect_rows(
        gazette_digest(spark, awkward_dir, run, days=["2026-02-02"])
    )
    errors = dict(
        read_output_rows(run, "logs", "court_case_problems", "processo_id", "problem")
    )
    assert errors == {"005/5/2022": "no decision", "009/9/2021": "not fetched"}
    no_pages_dir = write_tables(
        tmp_path / "raw", **awkward.TABLES | {"portal_pages": []}
    )
    assert_same_rows(
        gazette_digest(
            spark, no_pages_dir, run.at(run.now), days=["2026-02-02"], reuse_cases=True
        ),
        expected,
    )


def test_court_load_normalizes_requested_case_numbers(spark, awkward_dir, run):
    loaded_df = court_cases_load(
        spark, awkward_dir, run, cases=["40/1/2019", "1/1/1999"]
    )
    assert [row.processo_id for row in loaded_df.collect()] == ["040/1/2019"]
    assert read_output_rows(
        run, "logs", "court_case_problems", "processo_id", "problem"
    ) == [("001/1/1999", "not fetched")]


def test_pipeline_builds_linked_digest_from_raw_pages(spark, awkward_dir, run):
    items = {
        item["item_html"]: item
        for item in collect_rows(gazette_digest_from_sources(spark, awkward_dir, run))
    }
    assert {item["data_publicacao"] for item in items.values()} == {date(2026, 2, 2)}
    (decree,) = [
        text for text in items if text.startswith("<b>DECRETO Nº 1 DE 2026</b>")
    ]
    assert decree.endswith('Ficha?ctid=51">Abrir voto</a> (02/08/2025)')
    assert items[decree]["heading"] == "Atos do Prefeito"
    assert sum(text.startswith("PORTARIA 1") for text in items) == 1
    assert not any("Último" in text for text in items)


def test_folder_model_beats_majority_class_baseline_on_holdout(spark, sample_dir, run):
    entries = read_rows(sample_dir, "digest_entries")
    train_counts = Counter(
        row["pasta"]
        for row in entries
        if row["pasta"] and row["data_publicacao"] < date(2026, 2, 1)
    )
    labeled_rows = [
        row
        for row in collect_rows(digest_folder_suggest(spark, sample_dir, run))
        if row["label"]
    ]
    accuracy = sum(row["label"] == row["suggested"] for row in labeled_rows) / len(
        labeled_rows
    )
    baseline = sum(
        row["label"] == train_counts.most_common(1)[0][0] for row in labeled_rows
    ) / len(labeled_rows)
    assert accuracy >= baseline + 0.25
    assert read_output_rows(
        run, "reports", "digest_folder_accuracy", "accuracy", "baseline"
    ) == [(accuracy, baseline)]


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, awkward_dir):
    def make_entry(entry_id, month, text, folder):
        return {
            "entry_id": entry_id,
            "data_publicacao": date(2026, month, 1),
            "content_email": text,
            "pasta": folder,
        }

    entries = [
        *(make_entry(entry_id, 1, "vacina", " A ") for entry_id in (1, 2)),
        make_entry(3, 1, "obra ponte rua", "B"),
        make_entry(4, 2, "Obra, PONTE e rua", "C"),
        make_entry(5, 1, "123", None),
        make_entry(6, 2, " ", "C"),
    ]
    predictions_df = digest_folder_suggest(
        spark, write_tables(tmp_path, digest_entries=entries)
    )
    assert sorted(predictions_df.collect()) == [(4, "C", "B"), (5, None, "A")]
    assert {
        row.suggested for row in digest_folder_suggest(spark, awkward_dir).collect()
    } == {None}

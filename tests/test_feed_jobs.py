from __future__ import annotations

import csv
import random
from collections import Counter

from tests import brute_force
from tests.brute_force.common import parse_json
from tests.brute_force.feeds import unit_envelopes
from tests.builders import lab_batch, response
from tests.support import assert_same_rows, collect_rows, write_tables, read_output_rows
from wardlake.plans.feeds.lab import lab_results_load
from wardlake.plans.feeds.periods import period_api_load, period_coverage
from wardlake.plans.feeds.search import search_hits_load
from wardlake.plans.feeds.units import unit_api_load
from wardlake.plans.feeds.weather import weather_series_load


def test_lab_tables_are_linked_and_keep_childless_parents(spark, awkward_dir, run):
    lab_results_load(spark, awkward_dir, run)
    requests = read_output_rows(
        run, "lab", "solicitacoes", "id", "paciente_nome", "provider", "loaded_at"
    )
    exams = read_output_rows(run, "lab", "exames", "id", "solicitacao_id")
    results = read_output_rows(run, "lab", "resultados", "exame_id", "resultado")
    assert (len(requests), len(exams), len(results)) == (6, 5, 5)
    assert {parent for _, parent in exams} < {row[0] for row in requests}
    assert {parent for parent, _ in results} <= {row[0] for row in exams}
    assert ("José", "lab_a", "2026-02-10 18:00:00") in {row[1:] for row in requests}
    assert Counter(
        reason
        for (reason,) in read_output_rows(run, "logs", "lab_refused_batches", "refusal")
    ) == {
        "batch reports an error": 1,
        "no batch": 2,
        "unreadable body": 1,
        "request failed": 1,
    }


def test_unit_envelopes_hold_their_elements(spark, data_dir):
    rows = [
        row | {"data": parse_json(row["data"])}
        for row in collect_rows(unit_api_load(spark, data_dir))
    ]
    assert_same_rows(rows, unit_envelopes(data_dir))


def test_unit_loads_route_log_and_report_only_what_was_asked_for(
    spark, awkward_dir, run, lake
):
    unit_api_load(
        spark, awkward_dir, run, endpoints=["vacina", "condicao"], days=["D-1"]
    )
    assert [
        path.name for path in (lake / "units/envelopes").glob("target_table=*")
    ] == ["target_table=vacinacao_ap10"]
    assert Counter(read_output_rows(run, "logs", "unit_requests", "success")) == {
        (True,): 2,
        (False,): 7,
    }
    assert len(read_output_rows(run, "reports", "unit_request_failures", "result")) == 7
    assert read_output_rows(
        run, "reports", "unit_extraction_rates", "area", "requests"
    ) == [("10", 8), ("?", 1), ("ALL", 9)]


def test_each_search_index_gets_its_own_table(spark, awkward_dir, run):
    search_hits_load(spark, awkward_dir, run)
    assert set(read_output_rows(run, "search", "indice_1", "laudo", "load_id")) == {
        (text, run.id) for text in ("", "[]", '{"texto":"a"}')
    }
    assert "laudo" not in run.table("search", "indice_0").read().columns
    refused = dict(
        read_output_rows(run, "logs", "search_refused_slices", "call_id", "verdict")
    )
    assert refused == {
        2: "mismatch",
        3: "shards",
        4: "no_total",
        5: "no_total",
        7: "no_total",
    }


def test_period_loads_write_no_table_for_an_endpoint_without_items(
    spark, awkward_dir, run, lake
):
    period_api_load(spark, awkward_dir, run, years=2)
    assert sorted(path.name for path in (lake / "periods").iterdir()) == [
        "cadastro",
        "carga",
    ]
    assert (
        period_api_load(
            spark, awkward_dir, endpoints=["cadastro"], month="2025-03-15"
        ).count()
        == 2
    )
    assert period_api_load(spark, awkward_dir, month="M-0").count() == 0


def test_a_call_may_have_any_number_of_pages(spark, tmp_path):
    pages = [
        response(
            "period",
            "carga",
            {"resultado": {"items": [{"n": number}], "next": number + 1}},
            call_id=1,
            page_no=number,
        )
        for number in range(1, 5001)
    ]
    assert (
        period_api_load(spark, write_tables(tmp_path, api_responses=pages)).count()
        == 5000
    )


def test_pages_are_followed_through_any_jumps_and_the_first_read_repeat_stays(
    spark, tmp_path
):
    generator = random.Random(9)

    def page(call, number):
        following = generator.choice(
            [number + 1, number + 1, generator.randrange(1, 14)]
        )
        result = {
            "items": [{"n": generator.randrange(4)}],
            "next": following,
            "pageCount": generator.randrange(13),
        }
        return response(
            "period",
            "cadastro",
            {"resultado": result},
            "2025-01-01",
            call_id=call,
            page_no=number,
        )

    pages = [
        page(call, number)
        for call in range(200)
        for number in range(1, 13)
        if generator.random() < 0.95
    ]
    data_dir = write_tables(tmp_path, api_responses=pages)
    for job in (period_api_load, period_coverage):
        assert_same_rows(
            job(spark, data_dir), brute_force.expected_rows(job.__name__, data_dir)
        )


def test_lab_loads_can_be_limited_to_areas_and_days(spark, awkward_dir, run):
    lab_results_load(
        spark,
        awkward_dir,
        run,
        areas=["21", "52"],
        since="2025-12-23",
        through="2026-01-05",
    )
    assert len(read_output_rows(run, "lab", "solicitacoes", "id")) == 2
    assert run.problems == []


def test_an_endpoint_that_cannot_name_a_folder_is_still_loaded(spark, tmp_path):
    endpoints = ["a\0/..", "ç" * 300]
    data_dir = write_tables(
        tmp_path,
        api_responses=[response("unit", name, [1], area="10") for name in endpoints],
    )
    assert {row.target_table for row in unit_api_load(spark, data_dir).collect()} == {
        f"{e}_ap10" for e in endpoints
    }


def test_a_staged_column_keeps_its_member_when_a_load_brings_another_spelling(
    spark, tmp_path, run
):
    loads = [{"resultado": "first"}], [
        {"Resultado": "odd"},
        {"Resultado": "odd"},
        {"resultado": "second"},
    ]
    for number, results in enumerate(loads):
        batch = lab_batch({"exames": {"exame": {"resultados": {"resultado": results}}}})
        lab_results_load(
            spark, write_tables(tmp_path / str(number), api_responses=[batch]), run
        )
    staged = read_output_rows(run, "lab", "resultados", "resultado", "Resultado_1")
    assert staged == [("", "odd"), ("", "odd"), ("first", None), ("second", "")]


def test_clashing_names_are_numbered_as_they_are_written(spark, tmp_path):
    items = [
        {"nome": "first", "Nome": "second"},
        {"Nome": "first", "nome": "second", "n": 1},
    ]
    hits = {
        "total": {"value": 2, "relation": "eq"},
        "hits": [7, *({"_source": item} for item in items)],
    }
    responses = [
        response("search", "index", {"hits": hits}),
        response("period", "cadastro", {"resultado": items}),
        response("period", "cadastro", {"resultado": {"items": items}}),
    ]
    data_dir = write_tables(tmp_path, api_responses=responses)
    for job, rows in ((search_hits_load, 2), (period_api_load, 4)):
        assert (
            job(spark, data_dir).select("fields.nome", "fields.nome_1").collect()
            == [("first", "second")] * rows
        )


def test_valid_json_is_read_whatever_its_strings_length_and_the_session(
    spark, tmp_path, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    lists = [f'[{{"a": "{"x" * 21_000_000}", "b": 1.50}}]', '[{"a": 1, "a": 22}]']
    responses = [response("unit", "vacina", body) for body in lists]
    responses += [
        response("period", "carga", f'{{"resultado": {body}}}') for body in lists
    ]
    data_dir = write_tables(tmp_path, api_responses=responses)
    for job in (unit_api_load, period_api_load):
        loaded = (
            job(spark, data_dir).selectExpr("length(fields.a)", "fields.b").collect()
        )
        assert sorted(loaded) == [(2, None), (21_000_000, "1.50")]


def test_every_endpoint_gets_a_table_however_long_its_name(spark, tmp_path, run, lake):
    endpoints = [
        *(f"e{number}" for number in range(20)),
        "n" * 300,
        "n" * 301,
        "007",
        "?",
    ]
    responses = [
        response("period", name, {"resultado": [{"name": name}]}) for name in endpoints
    ]
    period_api_load(spark, write_tables(tmp_path / "raw", api_responses=responses), run)
    assert len(list((lake / "periods").iterdir())) == len(endpoints)
    assert read_output_rows(run, "periods", "_007", "name") == [("007",)]


def test_districts_are_written_as_csv(spark, awkward_dir, run, lake):
    weather_series_load(spark, awkward_dir, run)
    rows = [
        row
        for part in (lake / "weather/districts").glob("*.csv")
        for row in csv.DictReader(part.open())
    ]
    assert sorted(row["district"] for row in rows) == ["Alto", "Baixo, o"]


def test_clashing_names_keep_their_written_order_beside_overlong_values(
    spark, tmp_path
):
    extras = {
        "string": f'"big": "{"x" * 21_000_000}"',
        "number": f'"big": {"7" * 1500}',
    }
    extras["name"] = f'"{"?" * 60_000}": 1'
    responses = []
    for kind, extra in extras.items():
        item = f'{{"nome": "first", "Nome": "second", "kind": "{kind}", {extra}}}'
        hits = f'{{"total": {{"value": 1, "relation": "eq"}}, "hits": [{{"_source": {item}}}]}}'
        responses.append(response("search", "index", f'{{"hits": {hits}}}'))
        responses.append(
            response(
                "period", "cadastro", f'{{"resultado": [{item}]}}', "2026-01-01 00:00"
            )
        )
    data_dir = write_tables(tmp_path, api_responses=responses)
    for load in (search_hits_load, period_api_load):
        found = (
            load(spark, data_dir)
            .selectExpr("fields.kind", "fields.nome", "length(fields.big)")
            .collect()
        )
        assert sorted(found) == [
            ("name", "first", None),
            ("number", "first", 1500),
            ("string", "first", 21_000_000),
        ]

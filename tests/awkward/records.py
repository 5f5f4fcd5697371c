"""Test records for the flat tables. All people, ids and addresses are synthetic."""

from __future__ import annotations

import json

from tests.builders import at, day, event, state, utc, visit


def _health_unit(cnes, area, system="aurora", has_data="sim"):
    unit = {"id_cnes": cnes, "area_programatica": area}
    return unit | {
        "prontuario_versao": system,
        "prontuario_episodio_tem_dado": has_data,
    }


def _episode(
    episode_id,
    icd_code,
    description=None,
    on="2026-02-09",
    unit="0000001",
    provider="brisa",
    entered=None,
    **patient,
):
    return {
        "episode_id": episode_id,
        "paciente": patient or None,
        "entrada_datahora": entered and at(entered),
        "estabelecimento": unit and {"id_cnes": unit, "nome": "Posto Um"},
        "prontuario": provider
        and {"fornecedor": provider, "id_prontuario_local": f"r{episode_id}"},
        "cid": icd_code and {"id": icd_code, "descricao": description},
        "data_particao": day(on),
    }


def _digest_entry(entry_id, content, on="2026-02-02", **overrides):
    return {
        "entry_id": entry_id,
        "data_publicacao": day(on),
        "content_email": content,
    } | overrides


def _extraction_outcome(on, gazette_type, success, updated_at="2026-02-09 06:00"):
    return {
        "data_publicacao": day(on),
        "tipo_diario": gazette_type,
        "extracao_sucesso": success,
        "updated_at": at(updated_at),
    }


def _query_job(
    job_id,
    created_at,
    charge_usd=None,
    email=None,
    dataset="vendas",
    table="t",
    **overrides,
):
    return {
        "job_id": job_id,
        "creation_time": utc(created_at),
        "job_user": email and {"email": email},
        "destination": {"dataset_id": dataset, "table_id": table},
        "query_text": '/* {"app": "builder", "node": "m"} */ select 1',
        "total_bytes_billed": 2**40,
        "billing_estimated_charge_in_usd": charge_usd,
    } | overrides


def _build_result(
    build_id,
    model,
    status,
    started="2026-02-03 02:00",
    finished="2026-02-03 02:59:59",
    **overrides,
):
    return {
        "build_id": build_id,
        "build_started": utc(started),
        "build_finished": utc(finished),
        "result_kind": "run",
        "model_name": model,
        "dataset_id": "vendas",
        "result_status": status,
    } | overrides


def _state_with_parameters(run_id, started, **parameters):
    return state(
        run_id,
        "COMPLETED",
        "2026-01-05 12:00",
        started,
        flow_parameters=json.dumps(parameters),
    )


UNITS = [
    _health_unit("0000001", "10"),
    _health_unit("0000002", "10"),
    _health_unit("0000003", None),
    _health_unit("0000004", "21", has_data="não"),
    _health_unit("0000005", "21", system="Aurora"),
    _health_unit("0000006", "52", system=None),
]

VISITS = [
    *[
        visit(
            1,
            1,
            "2025-12-31 23:59:59.999999",
            id_cnes="0000001",
            cpf="1",
            data_nascimento="29/02/2024",
        )
    ]
    * 2,
    visit(
        2,
        1,
        "2026-01-01 02:00",
        id_cnes="0000001",
        data_nascimento="2024-02-29",
        data_entrada=at("2025-02-28"),
    ),
    visit(
        3,
        1,
        "2026-01-01 02:00",
        "2026-02-01 02:00",
        id_cnes="0000003",
        data_nascimento="\u00a001-02-2030\t",
    ),
    visit(
        4,
        2,
        "2026-01-10 10:00",
        "2026-02-01 02:00:00.000001",
        data_nascimento="31/02/2000",
        queixa=" \u2003\n",
    ),
    visit(
        5,
        2,
        "2026-01-09 10:00",
        "2026-01-12 14:00",
        data_nascimento="01/02-2000",
        queixa="a\u00ad \u2013 b\x07\x85c",
    ),
    visit(
        6,
        3,
        "2026-02-06 23:59:59.999",
        "2026-02-06 23:59:59.5",
        data_nascimento="0000-01-01",
        queixa="Ç º ﬁ e\u0301 한",
    ),
    visit(
        7,
        -4,
        "2026-02-07 00:00",
        cpf=" ",
        urgente=True,
        risco=1,
        data_nascimento="1/2/2000",
        queixa="\u3000a\u200bb",
    ),
    visit(
        8,
        5,
        "2026-02-10 18:00",
        situacao=' "a", b;c ',
        queixa='x\r\ny\rz\n\\"\\',
        data_nascimento="  ",
    ),
    visit(
        9,
        6,
        "2026-02-10 18:00:00.000001",
        situacao="",
        queixa="#\0null",
        urgente=False,
        id_cnes="9999999",
        cpf="1",
    ),
    visit(
        10,
        7,
        "2026-02-10 00:00:00.12",
        situacao="situacao",
        queixa='""',
        urgente=True,
        data_nascimento="0999-12-31",
    ),
    visit(11, 9_000_000_000, "2026-02-11 00:00", queixa="palavra " * 20_000),
]

EPISODES = [
    *[
        _episode(
            1,
            "Y891",
            "Sequela",
            cpf="12345678901",
            nome="Zeca",
            entered="2026-02-08 18:00:00.000001",
        )
    ]
    * 2,
    _episode(
        2,
        "Y891",
        "Seqüela|  [nota] ÁGUDA []",
        cpf="12345678901",
        nome_social=" ",
        nome="Ana",
        unit="0000004",
    ),
    _episode(
        3, "Y891", "Sequela á", cpf="123", data_nascimento=day("2000-02-11"), unit=None
    ),
    _episode(
        4,
        "X99",
        " \u00a0",
        cpf=" " * 11,
        data_nascimento=day("2000-02-10"),
        unit="0000003",
    ),
    _episode(
        5,
        "X10",
        None,
        provider="cedro",
        entered="2026-02-01 18:00:01",
        nome="\U0001f600",
    ),
    _episode(
        6,
        "x60",
        "minúsculo",
        provider="duna",
        entered="2026-02-08 18:00",
        nome="\uff21",
    ),
    _episode(7, None, provider=None),
    _episode(
        8,
        "?",
        "interrogação",
        provider="enseada",
        entered="2026-02-10 18:00:01",
        cpf="",
    ),
    _episode(9, "W2", on="2026-02-10"),
    _episode(10, "X10", nome="\uff21"),
]

EVENTS = [
    event("2025-12-21 23:59:59"),
    event("2025-12-22 00:00", parameters='{"params": [{"page": 2}]}'),
    event("2025-12-22 00:30", parameters='{"params": [{"page": "2"}]}', user=""),
    event("2025-12-22 07:15", "Login em desenvolvimento", "500"),
    event("2025-12-22 07:30", "Login em desenvolvimento", "500", user=None),
    event(
        "2025-12-22 08:00",
        "(interno)",
        "500",
        parameters='{"params": [{"page": 2.50}]}',
    ),
    event(
        "2025-12-22 08:10", None, None, parameters='{"params": [{"page": {"n": 1}}]}'
    ),
    event("2025-12-22 08:20", "CONSULTA", parameters='{"params": [{"page": "{}"}]}'),
    event("2025-12-22 18:45", "Busca", parameters='{"params": [{"page": 3}]'),
    event(
        "2025-12-22 19:10", " Busca", parameters='{"params": [{"p\\u0061ge": true}]}'
    ),
    event("2025-12-27 10:10"),
    event("2025-12-27 10:40", parameters='{"params": [{"page": 3}]} and more'),
    event("2025-12-29 00:10", parameters='{"params": [{"page": 2}]}'),
    event("2026-02-10 17:59:59.999"),
    event("2026-02-10 18:00"),
]

CITY = "Diário Oficial do Município"
FEDERAL = " Diário Oficial da União - Seção 1"
ENTRIES = [
    _digest_entry(
        1,
        "b & <c> [tabela]",
        fonte=CITY,
        pasta="CONTROLADORIA-GERAL/OUTROS",
        edicao=7,
        voto="Proc. 40/1/2019.",
    ),
    _digest_entry(
        2,
        "B & <c>",
        pasta="AVISOS EDITAIS E TERMOS DE CONTRATOS/CONTROLADORIA-GERAL",
        voto="1234/2/2020",
        edicao=0,
    ),
    _digest_entry(3, "Anexo", edicao=9),
    _digest_entry(4, " • item"),
    _digest_entry(5, None, voto="null"),
    _digest_entry(
        6,
        "\U0001f600" * 501,
        pasta="A/SECRETARIA DE SAÚDE DA D'ÁGUA 2DE/DECRETOS N",
        link=" https://d.example/1 ",
    ),
    _digest_entry(
        7, "x" * 500, pasta="/OUTROS", link="https://d.example/2", voto="9/9/2021"
    ),
    _digest_entry(8, "y" * 900, fonte=" ", link="\u00a0"),
    _digest_entry(
        9, "Arquivar  nos termos do voto do\u00a0Relator\r\n\r\nfim", voto="40/1/2019"
    ),
    _digest_entry(10, "ÓRGÃO Nº 5 -Processo 1\n<br/>\nfim", voto="5/5/2022"),
    _digest_entry(
        11,
        "**Resolução SMS nº 1 de 3 de maio de 2026 $1 \\",
        on="2026-02-03",
        fonte=FEDERAL,
    ),
    _digest_entry(12, "decreto 2 de 2026", on="2026-02-03", fonte=CITY),
    _digest_entry(13, "sem diário algum", on="2026-02-04", fonte="Boletim"),
]

EXTRACTION_OUTCOMES = [
    _extraction_outcome("2026-02-02", "dorj", False, "2026-02-02 06:00"),
    *[_extraction_outcome("2026-02-02", "dorj", True)] * 2,
    _extraction_outcome("2026-02-02", "dorj", None),
    _extraction_outcome("2026-02-02", " DOU-extra", True),
    _extraction_outcome("2026-02-02", "dou-api", False, "2026-02-02 06:00"),
    _extraction_outcome("2026-02-02", "dou-api", None),
    _extraction_outcome("2026-02-03", "dou-api", True),
    _extraction_outcome("2026-02-03", "dorj", True),
    _extraction_outcome("2026-02-03", "dorj", False),
    _extraction_outcome("2026-02-05", "boletim", True),
    _extraction_outcome("2026-02-06", "dorj", True),
]

JOBS = [
    _query_job("at_start", "2026-02-03 02:00", 1.0),
    _query_job("at_end", "2026-02-03 02:59:59", statement_type="CREATE_MODEL"),
    _query_job("too_early", "2026-02-03 01:59:59.999999"),
    _query_job("script", "2026-02-03 02:30", statement_type="SCRIPT"),
    _query_job("unbilled", "2026-02-03 02:30", total_bytes_billed=None),
    _query_job("by_hand", "2026-02-03 02:30", query_text="select 1"),
    _query_job("elsewhere", "2026-02-03 03:00", 2.0, dataset="outro"),
    _query_job("nowhere", "2025-12-22 12:00", destination=None),
    _query_job(
        "day_old",
        "2026-02-09 21:00",
        0.9,
        "ana@saude.example",
        dataset=None,
        table="t" * 21,
    ),
    _query_job("too_old", "2026-02-09 20:59:59", 9.0, "ana@saude.example"),
    _query_job(
        "just_now", "2026-02-10 21:00", 0.9, "Scheduler", dataset="", table="t" * 20
    ),
    _query_job("dear", "2026-02-10 12:00", 7.0, "a@b@c", table=None),
    _query_job("cheap", "2026-02-10 12:00", 0.5, "ana@saude.example"),
    _query_job("automatic", "2026-02-10 12:00", 9.0, "scheduler@saude.example"),
    _query_job("anonymous", "2026-02-10 12:00", 9.0),
]

BUILD_RESULTS = [
    _build_result(
        1, "a", "warn", message="1__x", relation_name="`p`.`a`", owner_team="farmacia"
    ),
    _build_result(
        1,
        "b",
        "error",
        finished="2026-02-03 02:10",
        message="a___b",
        owner_team="Farmacia",
    ),
    _build_result(1, "c", "fail", result_kind="freshness", limit_count=3),
    _build_result(
        1,
        "c",
        "warn",
        result_kind="freshness",
        relation_name="`c`",
        limit_period="day",
        owner_team="dados",
    ),
    _build_result(
        1, "c", "warn", result_kind="freshness", relation_name="`c`", limit_period="day"
    ),
    _build_result(2, "a", "warn", "2026-02-03 02:30", "2026-02-03 03:00"),
    _build_result(
        2, "b", "pass", "2026-02-03 02:30", "2026-02-03 03:00", dataset_id="outro"
    ),
    _build_result(3, "a", "FAIL", "2026-02-03 03:00", "2026-02-03 02:00"),
]

FLOW_RUN_STATES = [
    state(1, "RUNNING", "2026-02-10 20:55", "2026-02-10 20:55"),
    state(1, "PENDING", "2026-02-10 20:55", "2026-02-10 20:56"),
    state(2, "RUNNING", "2026-02-10 20:56", "2026-02-10 20:55:00.5"),
    state(3, "PENDING", "2026-02-10 09:00", "2026-02-10 09:00"),
    state(4, "RUNNING", "2026-02-09 21:00", "2026-02-09 21:00"),
    state(4, "COMPLETED", "2026-02-10 21:00:01", table_rows=0),
    *[state(5, "RUNNING", "2026-02-09 21:00", "2026-02-09 20:59:59")] * 2,
    state(6, "RUNNING", "2026-02-09 03:00"),
    state(7, "RUNNING", "2026-02-09 10:45", "2026-02-01 00:00"),
    state(7, "CANCELLED", "2026-02-09 10:45"),
    state(
        8, "FAILED", "2026-02-09 22:15", message="Login failed. Cannot open database"
    ),
    state(8, "CRASHED", "2026-02-09 22:15", message="Invalid object name"),
    state(9, "FAILED", "2026-02-09 22:15:00.5", message="login failed", table_rows=3),
    state(9, "FAILED", "2026-02-09 22:15:00.5", table_rows=5),
    state(10, "CRASHED", "2026-05-02 03:00:00.5", message=""),
    state(11, "PAUSED", "2026-04-04 16:00", flow_parameters='{"relative_date": "D-1"'),
    _state_with_parameters(
        20,
        "2026-01-08 02:59",
        relative_date="M-13",
        data_referencia=" 2025/03",
        identificador="L1",
    ),
    _state_with_parameters(
        21,
        "2026-01-08 03:00",
        relative_date="Y-1",
        data_referencia=2024,
        identificador='{"10": 5}',
    ),
    _state_with_parameters(
        22,
        "2026-01-06 12:00",
        relative_date="D-007",
        identificador='{“AP10”: "", "10": 5.0}',
        ap=10,
    ),
    _state_with_parameters(
        23,
        None,
        relative_date="2026-01-31",
        data_referencia="2025-13",
        identificador="[“1”]",
        ap="1",
    ),
    _state_with_parameters(
        24,
        "2026-01-06 12:00",
        relative_date="Y-99999",
        data_referencia="2025-1",
        identificador=7,
    ),
]

RECORD_TABLES = {
    "health_units": UNITS,
    "visit_records": VISITS,
    "episodes": EPISODES,
    "usage_events": EVENTS,
    "digest_entries": ENTRIES,
    "status_ledger": EXTRACTION_OUTCOMES,
    "warehouse_jobs": JOBS,
    "model_results": BUILD_RESULTS,
    "run_states": FLOW_RUN_STATES,
}

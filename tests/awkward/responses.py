"""Synthetic external API responses for tests. Some are deliberately truncated or malformed."""

from __future__ import annotations

from tests.builders import at, lab_batch, response


def _lab_request(result, **overrides):
    exam = {
        "codigoExame": "E1",
        "dataAssinatura": None,
        "solicitante": {"nome": "Bia"},
        "solicitante_nome": "x",
    }
    exams = {"exame": exam | {"resultados": {"resultado": result}}}
    return {
        "codigoLis": 1,
        "codigoApoio": None,
        "paciente": {"nome": "José", "cpf": None},
        "exames": exams,
    } | overrides


def _unit_response(
    body, cnes="0000001", area="10", endpoint="vacina", start="2026-02-09", **overrides
):
    return response("unit", endpoint, body, start, id_cnes=cnes, area=area, **overrides)


def _search_response(
    call_id, page_no, sources, total=None, relation="eq", **body_fields
):
    hits = {
        "total": {"value": total, "relation": relation},
        "hits": [{"_source": source} for source in sources],
    }
    return response(
        "search",
        f"indice {call_id % 2}",
        {"hits": hits} | body_fields,
        call_id=call_id,
        page_no=page_no,
    )


def _period_response(
    call_id, page_no, result, endpoint="carga", start="2025-03-01", **overrides
):
    return response(
        "period",
        endpoint,
        {"resultado": result},
        start,
        call_id=call_id,
        page_no=page_no,
        **overrides,
    )


def _paginated_response(call_id, page_no, next_page, page_count=3, **overrides):
    return _period_response(
        call_id,
        page_no,
        {"items": [{"pagina": page_no}], "next": next_page, "pageCount": page_count},
        **overrides,
    )


def _catalog_response(name, modified="2026-02-10T12:00:00Z", **body_fields):
    return response("catalog", name, {"modified": modified} | body_fields)


def _folder_response(folder_id, *entries):
    return response("drive", folder_id, {"files": list(entries)})


def _drive_entry(
    entry_id, name, mime_type="file", modified="2026-02-05T00:00:00Z", **overrides
):
    return {
        "id": entry_id,
        "name": name,
        "mimeType": mime_type,
        "modifiedTime": modified,
    } | overrides


LAB_RESPONSES = [
    lab_batch(
        _lab_request({"codigoApoio": "R1", "resultado": "5"}), status=200, numero=1
    ),
    lab_batch(
        [
            _lab_request(
                [
                    {"codigoApoio": "R1", "resultado": "6"},
                    {"codigoApoio": "R1", "resultado": None},
                ]
            )
        ]
    ),
    lab_batch([_lab_request({"codigoApoio": "R1", "resultado": "velho"})])
    | {"fetched_at": at("2026-01-01")},
    lab_batch(
        [_lab_request([], lote_status="x", etiquetas=["a"], nota="{}", jejum=True), {}],
        area="52",
        status=501,
    ),
    lab_batch(None, start="2026-01-05 01:31", status=None),
    lab_batch(
        _lab_request({"codigoApoio": "recusado"}), start="2026-02-09 22:30", status=500
    ),
    response("lab", "lab_a", {"lote": {}}, "2025-12-22", area="10"),
    response("lab", "lab_a", {"lote": [1]}, "2025-12-22", area="21"),
    response("lab", "lab_a", '{"lote": {"status": 200', "2025-12-22", area="22"),
    lab_batch(_lab_request({})) | {"status_code": None},
    response(
        "lab",
        "lab_b",
        '{"lote": {"solicitacoes": {"solicitacao": {"codigoLis": 1.0, "dataPedido": "2026-01-05T01:40:00", "exames": '
        '{"exame": [{"resultados": {"resultado": {"resultado": 12.50, "limite": 1E3, '
        '"texto": "3.10 \\"a\\" -0"}}}]}}}}}',
    ),
]

UNIT_RESPONSES = [
    _unit_response(
        [
            {"id": 1, "lote": None, "detalhe": {"nota": None}, "codigo": "5"},
            {"id": "1", "ativo": True, "lista": []},
        ]
    ),
    _unit_response(
        '[{"peso": 1.50, "zero": -0, "enorme": 123456789012345678901234567890123456789012}, null, 7, "{}", {}]'
    ),
    _unit_response([], cnes="0000002", endpoint="posicao"),
    _unit_response(
        [{"id": 2}], cnes=None, area=None, endpoint="outro/lugar", start=None
    ),
    _unit_response(
        [{"id": 3}],
        cnes="0000004",
        area="10",
        endpoint="condicao",
        start="2025-12-22 23:59",
    ),
    _unit_response('[{"id": 1}] trailing', cnes="0000002"),
    _unit_response('[{"id": 1}', cnes="0000002", area=None),
    _unit_response({"erro": 404}),
    _unit_response(None),
    _unit_response("down since 503", status_code=404),
    _unit_response(None, status_code=500),
    _unit_response(None, status_code=None, error_text="timeout"),
    _unit_response(None, status_code=None, start=None),
]

SEARCH_RESPONSES = [
    _search_response(1, 1, [{"n": "replaced"}], 20),
    _search_response(1, 1, [{"n": i} for i in range(15)], 20),
    _search_response(
        1,
        2,
        [
            {},
            {
                "data_solicitacao": "2026-01-01T02:59:59Z",
                "Situação Atual": None,
                "laudo": {"texto": "a"},
            },
            {"data_solicitacao": "2026-01-01T00:00:00.5-03:00", " ": 1},
            None,
            {"data_solicitacao": "ontem"},
            {"laudo": []},
        ],
    ),
    _search_response(1, 2, [{"n": "timed out"}], timed_out=True),
    _search_response(2, 1, [{"n": i} for i in range(18)], 20),
    _search_response(3, 1, [{"n": 1}], 1, _shards={"failed": 0, "skipped": 1}),
    _search_response(4, 1, [{"n": 1}], 1, "gte"),
    _search_response(5, 2, [{"n": 1}], 1),
    _search_response(6, 1, [], 0),
    _search_response(7, 1, [{"n": 1}], 1) | {"status_code": 502},
    _search_response(8, 1, [{"outro": 1}], 1),
]

PERIOD_RESPONSES = [
    *(
        _paginated_response(21, page_no, next_page)
        for page_no, next_page in ((1, 2), (2, 3), (3, 2))
    ),
    *(
        _paginated_response(22, page_no, next_page, 7)
        for page_no, next_page in (
            (1, 5),
            (5, 6),
            (6, 3),
            (3, 4),
            (4, 5),
            (2, 3),
            (7, 1),
        )
    ),
    *(_paginated_response(23, page_no, page_no + 1) for page_no in (1, 3)),
    *(_paginated_response(24, page_no, page_no + 1) for page_no in (1, 2, 3)),
    _period_response(24, 2, None),
    _paginated_response(24, 1, None, status_code=500),
    _paginated_response(25, 2, None, start="2021-12-01"),
    _period_response(26, 1, [{"a": 1}, {"a": 1}, {"a": {"b": 1}}], "tratamento", None),
    _period_response(
        27,
        1,
        [
            {"CPF": "1", " ": 1, "Nº": None},
            {"Nº": None, "CPF": 1, " ": 2},
            {"CPF": "1"},
        ],
        "cadastro",
    ),
    _period_response(28, 1, [], "profilaxia", "2026-12-31 23:59"),
]

WEATHER_RESPONSES = [
    response(
        "weather",
        "Alto",
        {
            "hourly": {
                "time": ["2026-02-10T00:00", "logo", None],
                "temperature_2m": [None, 20],
            }
        },
    ),
    response(
        "weather",
        "Alto",
        {
            "hourly_units": {"temperature_2m": "°C"},
            "hourly": {"time": ["2026-02-10T01:00"] * 30, "temperature_2m": [1.5] * 25},
        },
    ),
    response("weather", "Baixo, o", {"hourly": {"time": ["2026-02-10T00:00"]}}),
    response("weather", "Baixo, o", "{"),
]

FX_RESPONSES = [
    response("fx", "primary", {"value": [{"cotacaoCompra": 5.1}]}, "2026-02-09"),
    response("fx", "primary", {"value": [{"cotacaoCompra": 6}]}, "2026-02-09 13:00"),
    response("fx", "primary", {"value": []}, "2026-02-09"),
    response("fx", "primary", {"value": [{"cotacaoCompra": "7"}]}, "2026-02-02"),
    response("fx", "secondary", {"date": "2026-02-03", "usd": {"brl": 5.3}}),
    response("fx", "secondary", {"date": "2026-01-03", "usd": {"brl": 5.2}}),
    response(
        "fx", "secondary", {"date": "2026-02-09", "usd": {"brl": 9.9}}, status_code=500
    ),
]

CATALOG_RESPONSES = [
    _catalog_response(
        "b",
        "2026-02-10T02:59:59Z",
        affected_projects=["z", "É", None, "z"],
        sources=["d"],
    ),
    _catalog_response(
        "a", None, created="2026-01-01T00:00:00-03:00", affected_projects=["z"]
    ),
    _catalog_response(
        "c",
        "2026-02-11T02:00:00Z",
        affected_projects=["q"],
        sources=["b", "a", "a", "unknown"],
    ),
    _catalog_response("d", sources=["c", "e"]),
    _catalog_response("e", sources=["d", "e"]),
    _catalog_response("f", "never", created="2026-02-10T12:00:00Z"),
    _catalog_response("g", sources=["unknown"]),
    response("catalog", "g", "[1]"),
    response("catalog", "h", "{"),
]

DRIVE_RESPONSES = [
    _folder_response(
        "root",
        _drive_entry("a", "A", "folder", "2020-01-01T00:00:00Z"),
        _drive_entry("b", "B/2", "folder"),
        _drive_entry("1", "um"),
    ),
    _folder_response(
        "root",
        _drive_entry("1", "um"),
        _drive_entry("t", "Lixo", "folder", trashed=True),
        _drive_entry("n", None, "folder"),
    ),
    _folder_response(
        "a",
        _drive_entry("b", "B", "folder"),
        _drive_entry("2", "dois", None, "2026-02-10T21:00:00-03:00"),
    ),
    _folder_response(
        "b",
        _drive_entry("a", "A", "folder"),
        _drive_entry("root", "topo", "folder"),
        _drive_entry("3", "três", None),
    ),
    _folder_response("t", _drive_entry("4", "quatro")),
    _folder_response("n", _drive_entry("5", "cinco")),
    _folder_response("solto", _drive_entry("6", "seis")),
]

API_RESPONSES = [
    *LAB_RESPONSES,
    *UNIT_RESPONSES,
    *SEARCH_RESPONSES,
    *PERIOD_RESPONSES,
    *WEATHER_RESPONSES,
    *FX_RESPONSES,
    *CATALOG_RESPONSES,
    *DRIVE_RESPONSES,
]

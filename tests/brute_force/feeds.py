from __future__ import annotations

import uuid
from collections import defaultdict
from datetime import date, datetime

from tests.brute_force.common import (
    LOCAL_TIMEZONE,
    get_nested,
    lower_name,
    parse_json,
    scalars,
    scalar_text,
)
from tests.support import read_rows


def answers(data_dir, feed):
    """Return a feed's HTTP 200 responses as (response, parsed body) pairs, oldest first."""
    rows = [
        row
        for row in read_rows(data_dir, "api_responses")
        if (row["feed"], row["status_code"]) == (feed, 200)
    ]
    rows.sort(key=lambda row: (row["fetched_at"], row["response_id"]))
    return [(row, parse_json(row["body"])) for row in rows]


def _get_list(node, *path):
    value = get_nested(node, *path)
    return (
        value if isinstance(value, list) else [value] if isinstance(value, dict) else []
    )


def _field_strings(fields, names):
    return [str(fields.get(name, "")) for name in names.split()]


def _id(*parts):
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, "|".join(parts)))


def _iter_lab_requests(data_dir):
    for response, document in answers(data_dir, "lab"):
        batch = get_nested(document, "lote")
        if get_nested(batch, "status") not in (None, "200", "501"):
            continue
        for position, request in enumerate(
            _get_list(batch, "solicitacoes", "solicitacao")
        ):
            fields = scalars(request) | scalars(batch, "lote_")
            for child in ("paciente", "responsaveltecnico"):
                fields |= scalars(request.get(child), f"{child}_")
            key = _field_strings(
                fields,
                "codigoLis codigoApoio dataPedido paciente_nome codunidade origem paciente_cpf",
            )
            exams = _get_list(request, "exames", "exame")
            row = {
                "response_id": response["response_id"],
                "position": position,
                "id": _id(*key),
                "fields": fields,
            }
            yield response, row | {"exams": len(exams)}, exams


def _iter_lab_exams(data_dir):
    for response, request, exams in _iter_lab_requests(data_dir):
        for position, exam in enumerate(exams):
            results = _get_list(exam, "resultados", "resultado")
            row = {
                "response_id": response["response_id"],
                "request_position": request["position"],
                "position": position,
                "solicitacao_id": request["id"],
                "id": _id(
                    request["id"],
                    *_field_strings(
                        scalars(exam), "codigoExame codigoApoio dataAssinatura"
                    ),
                ),
                "results": len(results),
                "fields": scalars(exam)
                | scalars(exam.get("solicitante"), "solicitante_"),
            }
            yield response, row, results


def _results(data_dir):
    for response, exam, results in _iter_lab_exams(data_dir):
        for fields in map(scalars, results):
            row = {
                "response_id": response["response_id"],
                "solicitacao_id": exam["solicitacao_id"],
                "exame_id": exam["id"],
                "id": _id(
                    *_field_strings(fields, "codigoApoio descricaoApoio"), exam["id"]
                ),
                "provider": response["endpoint"],
                "fields": fields,
            }
            yield response, row


def lab_requests(data_dir):
    return [row for _, row, _ in _iter_lab_requests(data_dir)]


def lab_exams(data_dir):
    return [row for _, row, _ in _iter_lab_exams(data_dir)]


def lab_results_load(data_dir):
    return [row for _, row in _results(data_dir)]


def stream_lab_results_upsert(data_dir):
    latest_by_id = {}
    for response, row in _results(data_dir):
        latest_by_id[row["id"]] = {
            name: row[name] for name in ("id", "exame_id", "response_id")
        }
        latest_by_id[row["id"]] |= {
            "resultado": row["fields"].get("resultado"),
            "fetched_at": response["fetched_at"],
        }
    return latest_by_id.values()


def unit_envelopes(data_dir):
    """Yield the expected ``unit_api_load`` rows, with ``data`` as parsed JSON."""
    tables = {
        "posicao": "estoque_posicao",
        "movimento": "estoque_movimento",
        "vacina": "vacinacao",
    }
    for response, document in answers(data_dir, "unit"):
        area = response["area"] or ""
        endpoint = response["endpoint"]
        for position, element in enumerate(
            document if isinstance(document, list) else ()
        ):
            yield {
                "response_id": response["response_id"],
                "position": position,
                "target_table": f"{tables.get(endpoint, endpoint)}_ap{area}",
                "source_ap": f"AP{area}",
                "source_cnes": response["id_cnes"],
                "target_date": response["range_start"]
                and response["range_start"].date(),
                "fields": scalars(element),
                "data": element,
            }


def _request_month(source):
    try:
        requested = datetime.fromisoformat(source.get("data_solicitacao"))
    except (TypeError, ValueError):
        requested = None
    return (
        requested.astimezone(LOCAL_TIMEZONE).date().replace(day=1)
        if requested and requested.tzinfo
        else date(2026, 2, 1)
    )


def search_hits_load(data_dir):
    pages_by_call = defaultdict(dict)
    for response, document in answers(data_dir, "search"):
        if document is not None and get_nested(document, "timed_out") is not True:
            pages_by_call[response["call_id"]][response["page_no"]] = response, document
    for call_id, pages in pages_by_call.items():
        hits = [
            (response, position, hit["_source"])
            for response, document in pages.values()
            for position, hit in enumerate(get_nested(document, "hits", "hits") or ())
            if get_nested(hit, "_source") and isinstance(hit["_source"], dict)
        ]
        total = get_nested(pages[1][1], "hits", "total") if 1 in pages else None
        has_incomplete_shards = any(
            int(get_nested(page, "_shards", status) or 0)
            for _, page in pages.values()
            for status in ("failed", "skipped")
        )
        if (
            has_incomplete_shards
            or get_nested(total, "relation") != "eq"
            or 20 * abs(len(hits) - int(total["value"])) > int(total["value"])
        ):
            continue
        for response, position, source in hits:
            yield {
                "response_id": response["response_id"],
                "position": position,
                "call_id": call_id,
                "target_table": response["endpoint"],
                "data_particao": _request_month(source),
                "fields": {
                    lower_name(name): text
                    for name, text in scalars(source).items()
                    if lower_name(name)
                },
            }


def period_api_load(data_dir):
    pages_by_call = defaultdict(dict)
    for response, document in answers(data_dir, "period"):
        pages_by_call[response["call_id"]][str(response["page_no"])] = (
            response,
            get_nested(document, "resultado"),
        )
    for call_id, pending_pages in pages_by_call.items():
        page_no, seen = "1", []
        while page_no in pending_pages and pending_pages[page_no][1] is not None:
            response, result = pending_pages.pop(page_no)
            for position, item in enumerate(
                result
                if isinstance(result, list)
                else get_nested(result, "items") or ()
            ):
                fields = scalars(item)
                if response["endpoint"] == "cadastro":
                    fields = {
                        lower_name(name): text
                        for name, text in fields.items()
                        if lower_name(name)
                    }
                    if fields in seen:
                        continue
                    seen.append(fields)
                period = response["range_start"] and f"{response['range_start']:%m/%Y}"
                row_key = {
                    "call_id": call_id,
                    "page_no": int(page_no),
                    "position": position,
                }
                yield row_key | {
                    "endpoint": response["endpoint"],
                    "period": period,
                    "fields": fields,
                }
            page_no = scalar_text(get_nested(result, "next"))


JOBS = (
    lab_requests,
    lab_exams,
    lab_results_load,
    stream_lab_results_upsert,
    search_hits_load,
    period_api_load,
)

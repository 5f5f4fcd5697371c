"""Reference implementation that computes the expected rows of the curated models from the raw tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force import expected_rows, feeds, files
from tests.brute_force.common import clean_text, trim
from tests.support import read_rows


def _text(value):
    return trim(value) or None


def _parse_timestamp(text, *formats):
    for fmt in formats:
        try:
            return datetime.strptime(text or "", fmt)
        except ValueError:
            continue
    return None


def _group_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return [
        (dict(zip(key_columns, key)), group)
        for key, group in groups.items()
        if None not in key
    ]


def _non_null_values(rows, column):
    return [row[column] for row in rows if row.get(column) is not None]


def _get_latest_visits(data_dir):
    """Return the latest version of each visit, ordered from oldest to newest."""
    births_by_row_id = {
        row["row_id"]: row for row in expected_rows("birth_dates_parse", data_dir)
    }
    latest_by_id = {}
    for row in sorted(
        read_rows(data_dir, "visit_records"),
        key=lambda row: (row["created_at"], row["row_id"]),
    ):
        latest_by_id.pop(row["id"], None)
        latest_by_id[row["id"]] = {
            "visit_id": row["id"],
            **{
                name: row[name]
                for name in ("row_id", "data_entrada", "risco", "urgente", "created_at")
            },
            **{
                name: _text(row[name])
                for name in ("id_cnes", "cpf", "paciente_nome", "situacao")
            },
            "birth_date": births_by_row_id[row["row_id"]]["birth_date"],
            "age": row["data_entrada"] and births_by_row_id[row["row_id"]]["age"],
            "queixa": clean_text(row["queixa"]) or None,
        }
    return list(latest_by_id.values())


def _aggregate_patients(visits):
    for key, group in _group_by(visits, "cpf"):
        last_non_null = {
            name: [None, *_non_null_values(group, name)][-1]
            for name in ("paciente_nome", "birth_date")
        }
        yield key | last_non_null | {
            "visits": len(group),
            "last_visit": max(_non_null_values(group, "data_entrada"), default=None),
        }


def _get_lab_requests(data_dir):
    return {
        row["id"]: {
            "request_id": row["id"],
            "id_cnes": _text(row["fields"].get("codunidade")),
            "cpf": _text(row["fields"].get("paciente_cpf")),
            "requested_at": _parse_timestamp(
                row["fields"].get("dataPedido"),
                "%Y-%m-%dT%H:%M:%S",
                "%Y-%m-%d %H:%M:%S",
            ),
        }
        for row in feeds.lab_requests(data_dir)
    }


def _iter_lab_results(data_dir, requests):
    for row in {row["id"]: row for row in feeds.lab_results_load(data_dir)}.values():
        values = {
            name: _text(row["fields"].get(name))
            for name in ("codigoApoio", "resultado", "unidade")
        }
        yield {
            "result_id": row["id"],
            "response_id": row["response_id"],
        } | values | requests[row["solicitacao_id"]]


def _aggregate_stock(data_dir):
    def to_decimal(amount):
        return Decimal(str(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    for key, group in _group_by(files.stock_position_load(data_dir), "sku"):
        priced_rows = [row for row in group if row["preco_unitario"] is not None]
        values = [
            to_decimal(row["qtd_dispo"]) * to_decimal(row["preco_unitario"])
            for row in priced_rows
        ]
        expiries = filter(
            None,
            (
                _parse_timestamp(row["validade"], "%Y-%m-%d", "%d/%m/%Y")
                for row in group
            ),
        )
        yield key | {
            "depots": len({row["depot"] for row in group}),
            "quantity": sum(to_decimal(row["qtd_dispo"]) for row in group),
            "stock_value": sum(values) if values else None,
            "first_expiry": min((expiry.date() for expiry in expiries), default=None),
        }


def _aggregate_daily_activity(visits, requests):
    events = [
        (row, row.get("data_entrada") or row.get("requested_at"))
        for row in (*visits, *requests)
    ]
    for key, group in _group_by(
        [row | {"day": ts and ts.date()} for row, ts in events], "id_cnes", "day"
    ):
        counts = {
            "visits": len(_non_null_values(group, "visit_id")),
            "lab_requests": len(_non_null_values(group, "request_id")),
        }
        yield key | counts | {"urgent_visits": sum(_non_null_values(group, "urgente"))}


def models(data_dir) -> dict[str, list[dict]]:
    visits = _get_latest_visits(data_dir)
    requests = _get_lab_requests(data_dir)
    return {
        "visits": visits,
        "patients": list(_aggregate_patients(visits)),
        "lab_requests": list(requests.values()),
        "lab_results": list(_iter_lab_results(data_dir, requests)),
        "stock_on_hand": list(_aggregate_stock(data_dir)),
        "unit_daily_activity": list(
            _aggregate_daily_activity(visits, requests.values())
        ),
    }

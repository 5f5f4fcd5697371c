from __future__ import annotations

import re
import unicodedata
from datetime import date, datetime, timedelta

from tests.brute_force.common import (
    LOCAL_TIMEZONE,
    clean_text,
    get_nested,
    parse_iso_date,
    parse_json,
    scalar_text,
    trim,
)
from tests.support import read_rows


def text_cleanup(data_dir):
    for row_id, text in {
        (row["row_id"], row["queixa"]) for row in read_rows(data_dir, "visit_records")
    }:
        cleaned = clean_text(text)
        unaccented = cleaned and "".join(
            c
            for c in unicodedata.normalize("NFKD", cleaned)
            if not unicodedata.combining(c)
        )
        yield {
            "row_id": row_id,
            "trimmed": trim(text) or None,
            "cleaned": cleaned,
            "unaccented": unaccented,
        }


def _subtract_months(day, months):
    day = day.replace(day=1)
    for _ in range(months):
        day = (day - timedelta(days=1)).replace(day=1)
    return day


def _parse_relative_date(text, today):
    if not (today and re.fullmatch(r"[DMY]-\d+", text or "")):
        return parse_iso_date(text)
    offset = int(text[2:])
    try:
        if text[0] == "D":
            return today - timedelta(days=offset)
        return (
            _subtract_months(today, offset)
            if text[0] == "M"
            else date(today.year - offset, 1, 1)
        )
    except (OverflowError, ValueError):
        return None


def run_parameters_resolve(data_dir):
    runs = {
        (row["run_id"], row["start_time"], row["flow_parameters"])
        for row in read_rows(data_dir, "run_states")
    }
    for run_id, start_time, params_json in runs:
        today = start_time and start_time.astimezone(LOCAL_TIMEZONE).date()
        params = parse_json(params_json)
        date_parts = re.split(
            "[-/]", trim(scalar_text(get_nested(params, "data_referencia"))) or ""
        )
        lab_code = scalar_text(get_nested(params, "identificador"))
        area = scalar_text(get_nested(params, "ap"))
        codes_by_area = parse_json(lab_code and re.sub("[“”]", '"', lab_code))
        if isinstance(codes_by_area, dict):
            lab_code = area and (
                scalar_text(codes_by_area.get("AP" + area))
                or scalar_text(codes_by_area.get(area))
            )
        yield {
            "run_id": run_id,
            "range_start": _parse_relative_date(
                scalar_text(get_nested(params, "relative_date")), today
            ),
            "reference_date": parse_iso_date(
                "-".join(date_parts + ["01"] * (3 - len(date_parts)))
            ),
            "period": today and f"{_subtract_months(today, today.day <= 7):%m/%Y}",
            "folder": today and f"{_subtract_months(today, today.day <= 6):%Y-%m}",
            "lab_code": lab_code,
        }


def _cell(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds").rstrip("0").rstrip(".")
    return (
        ""
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def database_csv_export(data_dir):
    unit_ids = [unit["id_cnes"] for unit in read_rows(data_dir, "health_units")]
    for member, table in {
        "UNIDADE": "health_units",
        "VISITAS": "visit_records",
        "ENVIOS": "api_responses",
    }.items():
        rows = read_rows(data_dir, table)
        for unit_id in unit_ids:
            for row in [row for row in rows if row["id_cnes"] == unit_id] or [{}]:
                fields = {name: _cell(value) for name, value in row.items()}
                yield {
                    "archive_name": f"{unit_id}.zip",
                    "member_name": f"{member}.csv",
                    "fields": fields,
                }


JOBS = (text_cleanup, run_parameters_resolve, database_csv_export)

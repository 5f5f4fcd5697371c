from __future__ import annotations

import hashlib
import posixpath
import re
from collections import Counter, defaultdict
from datetime import date

from tests.brute_force.common import (
    clean_name,
    distinct,
    parse_iso_date,
    lower_name,
    try_make_datetime,
    trim,
)
from tests.brute_force.formats import (
    parse_csv,
    parse_dbase_records,
    parse_dump_rows,
    parse_fixed_width_records,
    untar,
    unzip,
)
from tests.support import read_rows

# Measure columns for each stock profile. A trailing "?" marks a nullable column.
MEASURES = {
    "posicao": "volume peso_bruto qtd_dispo qtd_roma preco_unitario?",
    "pedidos": "valor? peso volume quantidade_peca valor_total?",
    "recebimento": "qt? qt_fis? pr_unit? vl_merc? vl_total? qt_rec?",
}


def find_landed_files(data_dir, pattern):
    """Yield the path, payload and capture groups of each landed file whose path matches ``pattern``."""
    for file in read_rows(data_dir, "landed_files"):
        if match := re.fullmatch(pattern, file["file_path"]):
            yield file["file_path"], file["payload"], *match.groups()


def _row_to_dict(names, cells):
    return {name: cell for name, cell in zip(names, cells + [""] * len(names)) if name}


def _stock_files(data_dir):
    for path, payload, depot, profile, day in find_landed_files(
        data_dir, r"stock/([^/]+)/([^/]+)_(\d{4}-\d\d-\d\d)\.csv"
    ):
        header, rows = parse_csv(payload, ";", escapechar="\\", doublequote=False)
        yield path, depot, profile, parse_iso_date(day), [
            _row_to_dict(header, row) for row in rows
        ]


def stock_snapshot_check(data_dir):
    for path, _, _, snapshot_date, rows in _stock_files(data_dir):
        dates = [parse_iso_date(row.get("data_atualizacao", "")[:10]) for row in rows]
        valid_dates = list(filter(None, dates))
        verdict = (
            "empty"
            if not rows
            else "stale" if not snapshot_date or dates[0] != snapshot_date else "mixed"
        )
        yield {
            "file_path": path,
            "row_count": len(rows),
            "first_date": dates[0] if rows else None,
            "min_date": min(valid_dates, default=None),
            "max_date": max(valid_dates, default=None),
            "verdict": (
                "current"
                if snapshot_date and set(dates) == {snapshot_date}
                else verdict
            ),
        }


def _parse_amounts(profile, row):
    amounts = {}
    for measure in MEASURES[profile].split():
        text = row.get(measure.rstrip("?"), "")
        if set(text) - set("0123456789,.+-"):
            raise ValueError(text)
        amounts[measure.rstrip("?")] = (
            None
            if not text and measure.endswith("?")
            else float(text.replace(",", "."))
        )
    return amounts


def _stock_rows(data_dir, wanted):
    latest_by_depot = {}
    for _, depot, profile, snapshot_date, rows in sorted(
        _stock_files(data_dir), key=lambda file: file[0]
    ):
        if (
            profile == wanted
            and rows
            and rows[0].get("data_atualizacao", "").startswith(str(snapshot_date))
        ):
            filtered_rows = [
                (row_no, row)
                for row_no, row in enumerate(rows, 1)
                if row["sku"] or profile != "posicao"
            ]
            try:
                latest_by_depot[depot] = [
                    (snapshot_date, row_no, row, _parse_amounts(profile, row))
                    for row_no, row in filtered_rows
                ]
            except ValueError:
                continue
    for depot, rows in latest_by_depot.items():
        for snapshot_date, row_no, row, amounts in rows:
            yield {
                "depot": depot,
                "row_no": row_no,
                "snapshot_date": snapshot_date,
                "sku": row["sku"],
            }, row, amounts


def stock_file_rejections(data_dir):
    def is_invalid(row, measure):
        text = row.get(measure.rstrip("?"), "")
        digits = re.sub(
            "[.,]", "", text[1:] if text.startswith(("+", "-")) else text, count=1
        )
        return (
            not (digits.isascii() and digits.isdigit())
            if text
            else not measure.endswith("?")
        )

    for path, depot, profile, snapshot_date, rows in _stock_files(data_dir):
        filtered_rows = [row for row in rows if row.get("sku") or profile != "posicao"]
        invalid_measures = [
            name
            for row in filtered_rows
            for name in MEASURES.get(profile, "").split()
            if is_invalid(row, name)
        ]
        if not rows:
            reason = "no rows"
        elif not rows[0].get("data_atualizacao", "").startswith(str(snapshot_date)):
            reason = "not updated on the date in its name"
        else:
            reason = (
                invalid_measures
                and f"invalid number in {min(invalid_measures).rstrip('?')}"
            )
        if reason and profile in MEASURES:
            yield {
                "file_path": path,
                "depot": depot,
                "profile": profile,
                "snapshot_date": snapshot_date,
                "rejection": reason,
            }


def stock_position_load(data_dir):
    for key, row, amounts in _stock_rows(data_dir, "posicao"):
        status_date = (
            parse_iso_date("-".join(reversed(row["dt_situacao"].split("/"))))
            if "/" in row["dt_situacao"]
            else None
        )
        yield key | amounts | {
            "descricao": row["descricao"],
            "validade": row["validade"][:10],
            "dt_situacao": status_date,
        }


def stock_movements_load(data_dir):
    for profile in ("pedidos", "recebimento"):
        for key, _, amounts in _stock_rows(data_dir, profile):
            yield from (
                key | {"profile": profile, "measure": name, "amount": amounts[name]}
                for name in amounts
            )


def roster_export_load(data_dir):
    core_columns = "cod_escala cnes_executante nome_profissional vagas_1a_vez situacao observacao".split()
    for path, payload in find_landed_files(data_dir, r"roster/.*\.csv"):
        header, rows = parse_csv(payload, ";")
        names = distinct(
            name and name.replace("__", "_")
            for name in distinct(map(lower_name, header))
        )
        for row_index, row in enumerate(rows):
            if rows.index(row) == row_index:
                fields = _row_to_dict(names, row)
                core_fields = {name: fields.pop(name, None) for name in core_columns}
                yield {
                    "file_path": path,
                    "row_no": row_index + 1,
                    **core_fields,
                    "other_fields": fields,
                }


def _infer_column_type(cells, non_null_cells):
    if all(
        re.fullmatch(r" *[+-]?[0-9]+ *", cell) and -(2**63) <= int(cell) < 2**63
        for cell in cells
    ):
        return "bigint"
    if all(
        re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell)
        for cell in non_null_cells
    ):
        return "double"
    return (
        "boolean"
        if {cell.lower() for cell in non_null_cells} <= {"true", "false"}
        else "string"
    )


def csv_types_infer(data_dir):
    null_pattern, column_stats = (
        r"|NA|N/A|n/a|<NA>|#NA|#N/A|#N/A N/A|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)",
        [],
    )
    for path, payload in find_landed_files(data_dir, r"roster/.*\.csv"):
        header, rows = parse_csv(payload, ";")
        names = distinct(
            name and name.replace("__", "_")
            for name in distinct(map(lower_name, header))
        )
        for name in filter(None, names if rows else ()):
            cells = [_row_to_dict(names, row)[name] for row in rows]
            non_null_cells = [
                cell for cell in cells if not re.fullmatch(null_pattern, cell)
            ]
            counts = {
                "present_cells": len(non_null_cells),
                "missing_cells": len(cells) - len(non_null_cells),
            }
            column_stats.append(
                {
                    "file_path": path,
                    "column_name": name,
                    "file_type": _infer_column_type(cells, non_null_cells),
                }
                | counts
            )
    for row in column_stats:
        types = {
            other["file_type"]
            for other in column_stats
            if other["column_name"] == row["column_name"]
        }
        widened_type = "double" if types == {"bigint", "double"} else "string"
        yield row | {
            "table_type": row["file_type"] if len(types) == 1 else widened_type
        }


def sheets_load(data_dir):
    for _, payload, book, sheet in find_landed_files(
        data_dir, r"sheets/([^/]+)/([^/]+)\.csv"
    ):
        header, rows = parse_csv(payload, ",")
        names = list(map(lower_name, header))
        if all(names) and len(set(names)) == len(names):
            for row_no, row in enumerate(rows, 1):
                yield {
                    "book": book,
                    "sheet": sheet,
                    "row_no": row_no,
                    "fields": _row_to_dict(names, row),
                }


def column_names_clean(data_dir):
    for path, payload, folder in find_landed_files(
        data_dir, r"(roster|sheets)/.*\.csv"
    ):
        header, _ = parse_csv(payload, ";" if folder == "roster" else ",")
        for position, (raw, name) in enumerate(
            zip(header, distinct(map(lower_name, header)))
        ):
            yield {
                "file_path": path,
                "position": position,
                "raw_name": raw,
                "clean_name": clean_name(raw),
                "column_name": name,
            }


def recipients_routing(data_dir):
    for _, payload, book in find_landed_files(
        data_dir, r"sheets/([^/]+)/destinatarios\.csv"
    ):
        header, rows = parse_csv(payload, ",")
        for error_mode in (False, True):
            recipients = {"to": [], "cc": [], "bcc": []}
            for row in (_row_to_dict(header, list(map(trim, row))) for row in rows):
                if "@" in row["email"] and (
                    row.get("recebe_erro", "").lower() == "true" or not error_mode
                ):
                    recipients.get(row["tipo"].lower(), []).append(row["email"])
            address_columns = {
                f"{kind}_addresses": addresses for kind, addresses in recipients.items()
            }
            yield {
                "book": book,
                "error_mode": error_mode,
                **address_columns,
                "usable": any(recipients.values()),
            }


def lenient_csv_scan(data_dir):
    for path, payload, delimiter_code in find_landed_files(
        data_dir, r"extracts/.*\.([cp])sv"
    ):
        clean_payload = (payload or b"").replace(b"\0", b"")
        header, rows = parse_csv(
            clean_payload, "," if delimiter_code == "c" else "|", skipinitialspace=True
        )
        for row_no, row in enumerate(rows, 1):
            cells = dict(zip(header, row)) if len(row) <= len(header) else {}
            values = {name: cells.get(name) for name in ("codigo", "nome", "nota")}
            yield {
                "file_path": path,
                "row_no": row_no,
                **values,
                "bad_line": len(row) > len(header),
            }


def _export_month(path):
    digits = path[-10:-4]
    if digits.isdigit():
        year, month = (
            (digits[:4], digits[4:])
            if int(digits[:2]) > 12
            else (digits[2:], digits[:2])
        )
        if 2001 <= int(year) <= 2099 and 1 <= int(month) <= 12:
            return date(int(year), int(month), 1)
    return date(2026, 2, 1)


def registry_export_load(data_dir):
    for path, payload in find_landed_files(data_dir, r"registry/.*\.zip"):
        for member, content in unzip(payload) or ():
            header, rows = parse_csv(content if member.endswith(".csv") else b"", ",")
            for row_no, row in enumerate(rows, 1):
                yield {
                    "file_path": path,
                    "member_name": member,
                    "row_no": row_no,
                    "target_table": clean_name(posixpath.basename(member)[:-4]),
                    "data_particao": _export_month(path),
                    "fields": _row_to_dict(distinct(map(clean_name, header)), row),
                }


def dbf_to_csv(data_dir):
    for path, payload in find_landed_files(data_dir, r"dbf/.*\.[dD][bB][fF]"):
        yield from (
            {"file_path": path, "record_no": record_no, "fields": cells}
            for record_no, cells in parse_dbase_records(payload)
        )


def fixed_width_scan(data_dir):
    layouts = dict(find_landed_files(data_dir, r"unpacked/.*\._Sd"))
    for path, payload in find_landed_files(data_dir, r"unpacked/[^/]+/[^/]+\._S"):
        if payload and layouts.get(path + "d"):
            for record_no, fields in enumerate(
                parse_fixed_width_records(payload, layouts[path + "d"]), 1
            ):
                yield {"file_path": path, "record_no": record_no, "fields": fields}


def record_fields_profile(data_dir):
    cells_by_field = defaultdict(list)
    for record in fixed_width_scan(data_dir):
        _, unit, file_name = record["file_path"].split("/")
        for field, value in record["fields"].items():
            cells_by_field[file_name.removesuffix("._S"), field].append((unit, value))
    for (table, field), cells in cells_by_field.items():
        non_blank_cells = [(unit, value) for unit, value in cells if trim(value)]
        yield {
            "source_table": table,
            "field": field,
            "units": len({unit for unit, _ in cells}),
            "filling_units": len({unit for unit, _ in non_blank_cells}),
            "records": len(cells),
            "blank_records": len(cells) - len(non_blank_cells),
            "different_values": len({value for _, value in non_blank_cells}),
            "longest_value": max(
                (len(value) for _, value in non_blank_cells), default=0
            ),
        }


def sql_dump_scan(data_dir):
    for path, payload in find_landed_files(data_dir, r"unpacked/[^/]+/hospital\.sql"):
        yield from (
            {"file_path": path, "source_table": table, "fields": row}
            for table, row in parse_dump_rows(payload or b"")
        )


def legacy_records_load(data_dir):
    for path, payload, unit in find_landed_files(
        data_dir, r"backups/.*-(\d+)-openbase-[^/]*\.tar\.gz"
    ):
        members = untar(payload)
        source_metadata = {"file_path": path, "cnes": unit, "base_type": "openbase"}
        for table in ("triagem", "alta", "censo"):
            if {f"{table}._S", f"{table}._Sd"} <= set(members):
                for record_no, fields in enumerate(
                    parse_fixed_width_records(
                        members[f"{table}._S"], members[f"{table}._Sd"]
                    ),
                    1,
                ):
                    yield source_metadata | {
                        "target_table": table,
                        "record_no": record_no,
                        "fields": fields,
                    }


def legacy_dump_load(data_dir):
    for path, payload, unit in find_landed_files(
        data_dir, r"backups/.*-(\d+)-sql-[^/]*\.tar\.gz"
    ):
        for table, fields in parse_dump_rows(untar(payload).get("hospital.sql", b"")):
            yield {
                "file_path": path,
                "target_table": table,
                "cnes": unit,
                "base_type": "postgres",
                "fields": fields,
            }


def latest_backups_load(data_dir):
    row_counts = Counter(
        row["file_path"]
        for row in [*legacy_records_load(data_dir), *legacy_dump_load(data_dir)]
    )
    pattern = r"backups/([^/]+)/hosp[^/]*-(\d+)-(sql|openbase)-(\d\d)-(\d\d)-(\d{4})-(\d\d)h(\d\d)m[^/]*"
    rows_by_unit, latest_timestamps = {}, {}
    for path, _, folder, unit, kind, day, month, year, hour, minute in sorted(
        find_landed_files(data_dir, pattern)
    ):
        timestamp = try_make_datetime(year, month, day, hour, minute)
        if timestamp and (
            (folder, unit, kind) not in latest_timestamps
            or timestamp > latest_timestamps[folder, unit, kind]
        ):
            latest_timestamps[folder, unit, kind] = timestamp
            defaults = dict.fromkeys(
                ("openbase_path", "sql_path", "openbase_rows", "sql_rows")
            )
            row = rows_by_unit.setdefault(
                (folder, unit), {"folder": folder, "cnes": unit, **defaults}
            )
            row |= {f"{kind}_path": path, f"{kind}_rows": row_counts[path]}
    return rows_by_unit.values()


def drive_files_migrate(data_dir):
    for file in read_rows(data_dir, "landed_files"):
        path, payload = file["file_path"], file["payload"]
        if not (
            path.startswith("drive/")
            and date(2026, 2, 1) <= file["modified_at"].date() <= date(2026, 2, 10)
        ):
            continue
        members = (
            None
            if payload is None
            else unzip(payload) if path.lower().endswith(".zip") else [("", payload)]
        )
        members = members and [
            (name.replace("\\", "/"), content) for name, content in members
        ]
        if members is None or any(".." in name.split("/") for name, _ in members):
            null_fields = dict.fromkeys(("target_path", "size_bytes", "sha256"))
            yield {
                "file_path": path,
                "member_path": "",
                "status": "failed",
                **null_fields,
            }
            continue
        for name, content in members:
            if not name.endswith("/"):
                target = (
                    f"{posixpath.dirname(path)}/{name.strip('/')}" if name else path
                )
                yield {
                    "file_path": path,
                    "member_path": name.strip("/"),
                    "target_path": target.removeprefix("drive/"),
                    "status": "success",
                    "size_bytes": len(content),
                    "sha256": hashlib.sha256(content).hexdigest(),
                }


def build_log_records(data_dir):
    for path, payload in find_landed_files(data_dir, "logs/.*"):
        _, *parts = re.split(
            r"\x1b\[0m(\d\d:\d\d:\d\d\.\d\d)\d{4}",
            (payload or b"").decode(errors="ignore"),
        )
        for record_no, (log_time, body) in enumerate(
            zip(parts[::2], map(trim, parts[1::2])), 1
        ):
            level = body[1:6].replace(" ", "")
            message = trim(re.sub(r"\x1b\[\d+m", "", body[7:]))
            yield {
                "file_path": path,
                "record_no": record_no,
                "log_time": log_time,
                "level": level,
                "message": message,
            }


def build_log_digest(data_dir):
    ignored_prefixes = (
        "install",
        "updated version",
        "updates available",
        "up to date!",
        "unable to do partial",
    )
    for record in build_log_records(data_dir):
        text = trim(
            record["message"]
            .removeprefix("[MainThread]:")
            .removeprefix("[ThreadPool]:")
        )
        text = re.sub(r"\A\[Thread-\d+ \(?\]:", "-", text)
        is_ignored = (
            not text
            or text.lower().startswith(ignored_prefixes)
            or re.match(r"\[WARNING\]\[[a-zA-Z]+Deprecation\]:", text)
        )
        if record["level"] in ("info", "warn", "error") and not is_ignored:
            line = f"{record['log_time']} [{record['level']:<5}]   {text}"
            yield {
                "file_path": record["file_path"],
                "record_no": record["record_no"],
                "line": line,
            }


JOBS = (
    stock_snapshot_check,
    stock_file_rejections,
    stock_position_load,
    stock_movements_load,
    roster_export_load,
    csv_types_infer,
    sheets_load,
    column_names_clean,
    recipients_routing,
    lenient_csv_scan,
    registry_export_load,
    dbf_to_csv,
    fixed_width_scan,
    record_fields_profile,
    sql_dump_scan,
    legacy_records_load,
    legacy_dump_load,
    latest_backups_load,
    drive_files_migrate,
    build_log_records,
    build_log_digest,
)

"""Builders for test rows and files. All data built with them is synthetic, including names, ids and addresses."""

from __future__ import annotations

import io
import itertools
import json
import struct
import tarfile
import zipfile
from datetime import UTC, date, datetime

_id_counter = itertools.count(1)

at = datetime.fromisoformat
day = date.fromisoformat


def utc(text: str) -> datetime:
    return at(text).replace(tzinfo=UTC)


def visit(
    row_id: int, visit_id: int, created: str, received: str | None = None, **overrides
) -> dict:
    return {
        "row_id": row_id,
        "id": visit_id,
        "created_at": at(created),
        "received_at": at(received or created),
    } | overrides


def event(
    created: str, kind="Consulta de episódios", status="200", user="1", parameters=None
) -> dict:
    metadata = {"event_id": next(_id_counter), "created_at": at(created)}
    return metadata | {
        "tipo_evento": kind,
        "resultado": status,
        "autor_cpf": user,
        "parametros_adicionais": parameters,
    }


def state(
    run_id: int, name: str, occurred: str, started: str | None = None, **overrides
) -> dict:
    timestamps = {"occurrence": utc(occurred), "start_time": started and utc(started)}
    return (
        {"run_id": run_id, "flow_name": "carga", "state_name": name}
        | timestamps
        | overrides
    )


def response(
    feed: str, endpoint: str, body: object, start: str | None = None, **overrides
) -> dict:
    """Build an API response row with an increasing id. Bodies other than strings and None are serialized as JSON."""
    response_id = next(_id_counter)
    return {
        "response_id": response_id,
        "call_id": 10_000 + response_id,
        "feed": feed,
        "endpoint": endpoint,
        "range_start": start and at(start),
        "page_no": 1,
        "fetched_at": at("2026-02-10 06:00"),
        "status_code": 200,
        "body": (
            body
            if body is None or isinstance(body, str)
            else json.dumps(body, ensure_ascii=False)
        ),
    } | overrides


def lab_batch(
    requests: object, start: str = "2026-01-05 01:30", area: str = "10", **batch_fields
) -> dict:
    return response(
        "lab",
        "lab_a",
        {"lote": {"solicitacoes": {"solicitacao": requests}} | batch_fields},
        start,
        area=area,
    )


def page(kind: str, key: str, body: str | None, **overrides) -> dict:
    """Build a page fetch attempt with an increasing id, so rows built later count as newer."""
    return {
        "fetch_id": next(_id_counter),
        "page_kind": kind,
        "page_key": key,
        "url": "https://portal.example/",
        "fetched_at": at("2026-02-10 06:00"),
        "status_code": 200,
        "content_type": "text/html",
        "body": body,
    } | overrides


def landed(
    path: str,
    content: bytes | str | None = None,
    modified: str = "2026-02-05 12:00",
    **overrides,
) -> dict:
    payload = content.encode() if isinstance(content, str) else content
    return {
        "file_path": path,
        "size_bytes": len(payload or b""),
        "modified_at": utc(modified),
        "payload": payload,
    } | overrides


def build_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_tar(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def build_dbase_file(
    fields: list[tuple[str, str, int]], records: list[list[str]]
) -> bytes:
    """Build a dBASE III file. Each record is a deletion flag followed by the field values."""
    widths = [1, *(width for _, _, width in fields)]
    header = struct.pack("<4xIHH20x", len(records), 33 + 32 * len(fields), sum(widths))
    descriptors = b"".join(
        struct.pack("11sc4xB15x", n.encode("latin-1"), dtype.encode(), w)
        for n, dtype, w in fields
    )
    body = "".join(
        value.ljust(width) for record in records for value, width in zip(record, widths)
    )
    return b"\x03" + header[1:] + descriptors + b"\r" + body.encode("latin-1") + b"\x1a"


def build_imploded_stream(window_bits: int, bits: str) -> bytes:
    """Build an implode-compressed stream with uncoded literals from ``bits`` in read order, adding the end marker."""
    stream = bits.replace(" ", "") + "1" + "0" * 7 + "1" * 8
    return bytes([0, window_bits]) + int(stream[::-1], 2).to_bytes(
        (len(stream) + 7) // 8, "little"
    )

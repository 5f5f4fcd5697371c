"""Expressions for deterministic row IDs, person IDs and court case numbers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    instr,
    lit,
    regexp_replace,
    repeat,
    sha1,
    substring,
    translate,
    when,
)

from wardlake.functions.arrays import let
from wardlake.functions.text import extract, null_if_blank

UNIDENTIFIED_PATIENT_LABEL = "Paciente não identificado"


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Generate a version 5 UUID (RFC 9562) from a string, so the same content gets the same ID in every load."""

    def format_uuid(digest: Column) -> Column:
        variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
        return concat_ws(
            "-",
            substring(digest, 1, 8),
            substring(digest, 9, 4),
            concat(lit("5"), substring(digest, 14, 3)),
            concat(variant, substring(digest, 18, 3)),
            substring(digest, 21, 12),
        )

    digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    return let(
        digest,
        lambda bound_digest: when(bound_digest.isNotNull(), format_uuid(bound_digest)),
    )


def format_cpf(cpf: Column) -> Column:
    """Format an 11-character CPF (person ID) as ``xxx.xxx.xxx-xx``. Blanks become null; other values are unchanged."""
    return regexp_replace(
        null_if_blank(cpf), r"(?s)^(.{3})(.{3})(.{3})(.{2})\z", "$1.$2.$3-$4"
    )


def person_display_name(social_name: Column, name: Column, cpf: Column) -> Column:
    """Return a person's preferred name for reports, falling back to legal name, CPF, then a placeholder."""
    cpf_label = concat(lit("CPF "), format_cpf(cpf))
    return coalesce(
        null_if_blank(social_name),
        null_if_blank(name),
        cpf_label,
        lit(UNIDENTIFIED_PATIENT_LABEL),
    )


def extract_case_number(text: Column | str) -> Column:
    """The first court case number in a text, with its first part padded to three digits: ``040/100420/2019``."""
    case_number = extract(text, r"(?<!\d)\d++/\d++/\d{4}", 0)
    return concat(repeat(lit("0"), 4 - instr(case_number, "/")), case_number)

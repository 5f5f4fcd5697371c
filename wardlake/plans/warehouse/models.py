"""Curated model definitions. Each model is a function whose parameter names identify its input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from wardlake.functions.dates import (
    age_years,
    parse_iso_timestamp_ntz,
    parse_multi_format_date,
)
from wardlake.functions.text import blank_to_null, clean_text
from wardlake.operators.rows import get_latest_records

# Columns that give a lab result's position within its batch.
POSITION_COLUMNS = ("request_position", "exam_position", "result_position")
DAILY, WEEKLY = ("daily",), ("weekly",)


@dataclass(frozen=True)
class Model:
    """A table definition and its tests. A null or duplicate ``key`` fails the model; ``rules`` violations only warn.

    ``tags`` let a build select the model by schedule or purpose.
    """

    build: Callable[..., DataFrame]
    owner: str
    key: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    tags: tuple[str, ...] = ()
    dataset: str = "curated"

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(inspect.signature(self.build).parameters)


def _typed(name: str, data_type: str = "string", alias: str | None = None) -> Column:
    """Cast a staged string column, converting blanks to null. Casts already ignore surrounding spaces."""
    raw_value = col(name)
    value = (
        blank_to_null(raw_value)
        if data_type == "string"
        else when(raw_value != "", raw_value.try_cast(data_type))
    )
    return value.alias(alias or name)


def visits(staged_visits: DataFrame) -> DataFrame:
    """Return the latest version of each visit, deduplicated across loads."""
    key_types = {"gid": "long", "row_id": "long", "created_at": "timestamp_ntz"}
    versions_df = staged_visits.withColumns(
        {name: _typed(name, data_type) for name, data_type in key_types.items()}
    )
    latest_df = get_latest_records(
        versions_df, ["gid"], ["created_at", "row_id"]
    ).select(
        col("gid").alias("visit_id"),
        "row_id",
        *map(_typed, ("id_cnes", "cpf", "paciente_nome", "situacao")),
        parse_multi_format_date("data_nascimento").alias("birth_date"),
        _typed("data_entrada", "timestamp_ntz"),
        _typed("risco", "int"),
        _typed("urgente", "boolean"),
        nullif(clean_text(col("queixa")), lit("")).alias("queixa"),
        "created_at",
    )
    return latest_df.withColumn(
        "age", age_years(col("birth_date"), col("data_entrada").cast("date"))
    )


def patients(visits: DataFrame) -> DataFrame:
    """Return one row per patient CPF, with the latest non-null name and birth date."""

    def get_latest_non_null(name: str) -> Column:
        return max_by(
            name, when(col(name).isNotNull(), struct("created_at", "row_id"))
        ).alias(name)

    return (
        visits.dropna(subset="cpf")
        .groupBy("cpf")
        .agg(
            get_latest_non_null("paciente_nome"),
            get_latest_non_null("birth_date"),
            count("*").alias("visits"),
            F.max("data_entrada").alias("last_visit"),
        )
    )


def lab_requests(staged_lab_requests: DataFrame) -> DataFrame:
    """Deduplicate lab requests. The request ID is derived from these fields, so they are identical across fetches."""
    return staged_lab_requests.select(
        col("id").alias("request_id"),
        _typed("codunidade", alias="id_cnes"),
        _typed("paciente_cpf", alias="cpf"),
        parse_iso_timestamp_ntz(col("dataPedido")).alias("requested_at"),
    ).distinct()


def lab_results(staged_lab_results: DataFrame, lab_requests: DataFrame) -> DataFrame:
    """Return each result's last occurrence in its latest fetch, joined to its request's unit, patient and time."""
    results_df = staged_lab_results.select(
        col("id").alias("result_id"),
        col("solicitacao_id").alias("request_id"),
        *map(_typed, ("codigoApoio", "resultado", "unidade")),
        _typed("fetched_at", "timestamp_ntz"),
        _typed("response_id", "long"),
        *(_typed(name, "int") for name in POSITION_COLUMNS),
    )
    latest_df = get_latest_records(
        results_df, ["result_id"], ["fetched_at", "response_id", *POSITION_COLUMNS]
    ).drop(*POSITION_COLUMNS)
    return latest_df.join(
        lab_requests.withColumn("has_request", lit(True)), "request_id", "left"
    )


def stock_on_hand(staged_stock: DataFrame) -> DataFrame:
    """Aggregate available quantity, stock value and earliest expiry date per SKU across all depots."""
    quantity = _typed("qtd_dispo", "decimal(20,4)")
    return staged_stock.groupBy("sku").agg(
        count_distinct("depot").alias("depots"),
        F.sum(quantity).alias("quantity"),
        F.sum(quantity * _typed("preco_unitario", "decimal(16,4)")).alias(
            "stock_value"
        ),
        F.min(parse_multi_format_date("validade")).alias("first_expiry"),
    )


def unit_daily_activity(visits: DataFrame, lab_requests: DataFrame) -> DataFrame:
    """Count visits and lab requests per health unit and day."""
    visits_df = visits.select(
        "id_cnes", col("data_entrada").cast("date").alias("day"), "visit_id", "urgente"
    )
    requests_df = lab_requests.select(
        "id_cnes", col("requested_at").cast("date").alias("day"), "request_id"
    )
    return (
        visits_df.unionByName(requests_df, allowMissingColumns=True)
        .dropna(subset=["id_cnes", "day"])
        .groupBy("id_cnes", "day")
        .agg(
            count("visit_id").alias("visits"),
            count_if("urgente").alias("urgent_visits"),
            count("request_id").alias("lab_requests"),
        )
    )


MODELS = (
    Model(
        visits,
        "dados",
        ("visit_id",),
        {
            "risk_in_scale": "risco between 1 and 5",
            "has_unit": "id_cnes is not null",
            "plausible_age": "age between 0 and 120",
        },
        DAILY,
    ),
    Model(
        patients,
        "dados",
        ("cpf",),
        {"well_formed_id": "cpf rlike '^[0-9]{11}$'"},
        WEEKLY,
    ),
    Model(
        lab_requests,
        "vigilancia",
        ("request_id",),
        {"is_dated": "requested_at is not null"},
        DAILY,
    ),
    Model(
        lab_results,
        "vigilancia",
        ("result_id",),
        {"has_request": "has_request is not null"},
        DAILY,
    ),
    Model(
        stock_on_hand, "farmacia", ("sku",), {"not_negative": "quantity >= 0"}, DAILY
    ),
    Model(unit_daily_activity, "regulacao", ("id_cnes", "day"), tags=WEEKLY),
)

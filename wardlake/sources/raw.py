"""Raw input tables for jobs, each stored as Parquet at ``<data_dir>/<name>.parquet``.

Fetching happens outside Spark: clients land their results in ``api_responses``, ``portal_pages`` and ``landed_files``,
one row per request, attempt or file. ``timestamp_ntz`` columns hold local wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "health_units": """
        id_cnes string, nome string, area_programatica string, prontuario_versao string,
        prontuario_episodio_tem_dado string""",
    "visit_records": """
        row_id bigint, id bigint, id_cnes string, cpf string, paciente_nome string, data_nascimento string,
        data_entrada timestamp_ntz, situacao string, risco int, urgente boolean, queixa string,
        created_at timestamp_ntz, received_at timestamp_ntz""",
    "episodes": """
        episode_id bigint, paciente struct<cpf: string, nome: string, nome_social: string, data_nascimento: date>,
        entrada_datahora timestamp_ntz, saida_datahora timestamp_ntz,
        estabelecimento struct<id_cnes: string, nome: string>,
        prontuario struct<id_prontuario_local: string, fornecedor: string>,
        cid struct<id: string, descricao: string>, data_particao date""",
    "usage_events": """
        event_id bigint, created_at timestamp_ntz, tipo_evento string, resultado string, autor_cpf string,
        parametros_adicionais string""",
    "api_responses": """
        response_id bigint, call_id bigint, feed string, endpoint string, area string, id_cnes string,
        range_start timestamp_ntz, range_end timestamp_ntz, page_no int, fetched_at timestamp_ntz, status_code int,
        error_text string, body string""",
    "portal_pages": """
        fetch_id bigint, page_kind string, page_key string, url string, fetched_at timestamp_ntz, status_code int,
        content_type string, body string""",
    "landed_files": "file_path string, size_bytes bigint, modified_at timestamp, payload binary",
    "digest_entries": """
        entry_id bigint, data_publicacao date, edicao int, fonte string, content_email string, pasta string,
        link string, voto string""",
    "status_ledger": "data_publicacao date, tipo_diario string, extracao_sucesso boolean, updated_at timestamp_ntz",
    "warehouse_jobs": """
        job_id string, creation_time timestamp, job_user struct<email: string, name: string>,
        destination struct<project_id: string, dataset_id: string, table_id: string>, statement_type string,
        query_text string, total_bytes_billed bigint, billing_estimated_charge_in_usd double""",
    "run_states": """
        run_id bigint, flow_name string, run_name string, flow_parameters string, start_time timestamp,
        state_name string, message string, table_rows bigint, occurrence timestamp""",
    "model_results": """
        build_id bigint, build_started timestamp, build_finished timestamp, result_kind string, model_name string,
        dataset_id string, relation_name string, result_status string, message string, owner_team string,
        limit_count int, limit_period string""",
}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(raw_path(data_dir, name))

"""Declared schemas of the input tables and a scan that enforces them.

Reading with a declared schema (never inference) keeps column types stable
whatever the files hold and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "advertisers": "advertiser_id BIGINT, first_name STRING, last_name STRING",
    "campaigns": "campaign_id BIGINT, advertiser_id BIGINT, name STRING",
    "ad_events": "campaign_id BIGINT, dt STRING, status STRING",
    "series_pages": (
        "fetch_id BIGINT, catalog STRING, page INT, attempt INT, http_status INT, "
        "fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    "boards": "grid_id BIGINT, submitted_at TIMESTAMP_NTZ, board ARRAY<ARRAY<INT>>",
    "board_cells": "grid_id BIGINT, row INT, col INT, value INT",
    "samples": (
        "sample_id BIGINT, source STRING, lang STRING, created_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, text STRING"
    ),
    "model_answers": (
        "sample_id BIGINT, attempt INT, response STRING, total_tokens INT, "
        "call_error STRING, answered_at TIMESTAMP_NTZ"
    ),
    "golden_labels": (
        "sample_id BIGINT, sensitivity STRING, category STRING, labeled_at TIMESTAMP_NTZ"
    ),
    "sensitivity_levels": (
        "level STRING, rank INT, description STRING, risk_min INT, risk_max INT"
    ),
    "categories": "category STRING",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan ``<base>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))

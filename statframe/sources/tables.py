"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps jobs independent of schema inference,
lets Parquet prune columns and push filters into the scan, and fails early
when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "text_lines": ("file_path string, line_no bigint, value string, "
                   "file_mtime timestamp, ingest_ts timestamp"),
    "trials": ("trial_id bigint, unit_id bigint, trial_ts timestamp, outcome int, "
               "amount double, channel string, arrived_ts timestamp"),
    "chain_specs": ("chain_id bigint, unit_id bigint, sampler string, initial double, "
                    "iterations int, proposal_std double, width double, bracket string, "
                    "seed bigint, created_ts timestamp"),
    "chain_draws": ("chain_id bigint, run_id bigint, iter bigint, x double, "
                    "emitted_ts timestamp"),
    "matrix_rows": "matrix_id bigint, i bigint, values array<double>, loaded_ts timestamp",
    "matrix_cells": "matrix_id bigint, i bigint, j bigint, v double",
    "vectors": "vector_id bigint, i bigint, v double",
    "sample_points": "point_id bigint, x double, batch_ts timestamp",
    "coef_specs": ("spec_id bigint, n_col_blocks int, block_width int, n_nonzero int, "
                   "value double, n_blocks int, row_size int, sigma double, "
                   "output_path string, created_ts timestamp"),
    "search_terms": "term_id bigint, term string, added_ts timestamp",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_id bigint, user_id bigint, event_type string, value double",
    "lineitem": "l_orderkey bigint, l_quantity double",
    "supplier": "s_suppkey bigint, s_acctbal double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))

"""Declared schemas of the warehouse tables.

Tables are always read through these schemas rather than inferred, so a
missing column (for example ``source_raw_id`` in files written before payload
lineage existed) reads as NULL and a renamed column fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, I, L = StringType(), TimestampNTZType(), IntegerType(), LongType()
RATE = DecimalType(18, 6)
MONEY = DecimalType(18, 2)
PCT = DecimalType(10, 4)

RESPONSES = _schema(
    ("response_id", L), ("fetch_id", S), ("fetched_ts_utc", TS), ("series_id", S),
    ("endpoint", S), ("source_url", S), ("http_status_code", I), ("body", S),
)

PAYLOADS = _schema(
    ("raw_id", L), ("run_id", S), ("ingestion_ts_utc", TS), ("series_id", S),
    ("source_url", S), ("http_status_code", I), ("api_observation_count", I),
    ("response_json", S),
)

SERIES_CATALOG = _schema(
    ("series_id", S), ("series_name", S), ("native_frequency", S), ("units", S),
    ("seasonal_adjustment", S), ("source_name", S),
)

SERIES_DIM = _schema(
    ("series_id", S), ("series_name", S), ("native_frequency", S), ("units", S),
    ("seasonal_adjustment", S), ("source", S), ("last_refreshed_ts_utc", TS),
)

OBSERVATIONS = _schema(
    ("series_id", S), ("observation_date", DateType()), ("observation_value", RATE),
    ("is_missing", BooleanType()), ("native_frequency", S), ("run_id", S),
    ("ingestion_ts_utc", TS), ("source_raw_id", L),
)

LOAD_TRACKER = _schema(
    ("silver_load_tracker_id", L), ("run_id", S), ("pipeline_name", S), ("source_layer", S),
    ("target_layer", S), ("status", S), ("batch_size", I), ("total_rows_staged", I),
    ("total_rows_inserted", I), ("total_rows_updated", I), ("error_message", S),
    ("started_utc_dt", TS), ("finished_utc_dt", TS), ("created_utc_dt", TS),
    ("modified_utc_dt", TS),
)

RUN_LOG = _schema(
    ("run_log_id", L), ("pipeline_name", S), ("run_id", S), ("series_id", S), ("status", S),
    ("message", S), ("http_status_code", I), ("row_count", I), ("started_utc_dt", TS),
    ("finished_utc_dt", TS),
)

DATE_DIM = _schema(
    ("date_key", I), ("calendar_date", DateType()), ("year_num", ShortType()),
    ("quarter_num", ByteType()), ("month_num", ByteType()), ("month_name", S),
    ("week_start_date", DateType()), ("is_month_end", BooleanType()),
)

FACT_MEASURES = (
    ("dgs10_avg", RATE), ("dgs2_avg", RATE), ("t10y2y_avg", RATE), ("dff_avg", RATE),
    ("sofr_avg", RATE), ("cc_balance_avg", MONEY), ("consumer_credit_total", MONEY),
    ("unemployment_rate", PCT), ("cc_delinquency_rate", PCT),
)

MONTHLY_FACT = _schema(
    ("month_key", I), *FACT_MEASURES, ("stress_index", PCT), ("load_ts_utc", TS),
)

#: Minimal JSON schema of an observation payload: only the array is parsed,
#: every other member of the body is skipped by the parser.
OBSERVATION_BODY = StructType([
    StructField("observations", ArrayType(StructType([
        StructField("date", S), StructField("value", S),
    ])), True),
    StructField("_corrupt_record", S, True),
])

#: The latest log row of each pipeline run, kept by a stream.
RUN_STATUS = StructType([
    StructField("pipeline_name", StringType(), True), StructField("run_id", StringType(), True),
    StructField("status", StringType(), True), StructField("message", StringType(), True),
    StructField("row_count", IntegerType(), True), StructField("last_run_log_id", LongType(), True),
    StructField("last_log_ts_utc", TimestampNTZType(), True),
])

#: Minimal JSON schema of a series metadata response.
METADATA_BODY = StructType([
    StructField("seriess", ArrayType(StructType([
        StructField(name, S) for name in (
            "id", "title", "frequency", "frequency_short", "units",
            "seasonal_adjustment", "seasonal_adjustment_short",
        )
    ])), True),
    StructField("_corrupt_record", S, True),
])

PANEL_OBSERVATIONS = StructType([StructField("entity_id", StringType(), True)] + [
    f for f in OBSERVATIONS.fields if f.name in ("series_id", "observation_date", "observation_value", "is_missing", "native_frequency")])

TABLES: dict[str, StructType] = {
    "responses": RESPONSES,
    "payloads": PAYLOADS,
    "series_catalog": SERIES_CATALOG,
    "series_dim": SERIES_DIM,
    "observations": OBSERVATIONS,
    "panel_observations": PANEL_OBSERVATIONS,
    "load_tracker": LOAD_TRACKER,
    "run_log": RUN_LOG,
    "date_dim": DATE_DIM,
    "monthly_fact": MONTHLY_FACT,
}

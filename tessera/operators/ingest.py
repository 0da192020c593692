"""Bronze: landed responses to raw payload rows, and payloads to typed rows.

A payload body is parsed by ``from_json`` with a two-field schema. Faults that make a run unloadable (malformed JSON, an impossible
date) are found with array higher-order functions inside the payload's own
row, so no shuffle is needed to classify a payload; parallelism comes from
the number of payloads, and one multi-MB body is one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import (
    element_count,
    is_missing_marker,
    is_valid_json,
    observation_elements,
    parse_observation_body,
    parse_value,
    redact_api_key,
    strict_date,
)
from tessera.operators.sizing import broadcast_if_small

OBS_ENDPOINT = "series/observations"


def _bad_date(e: Column) -> Column:
    return e["date"].isNotNull() & strict_date(e["date"]).isNull()


def spread_bodies(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    A Parquet file of payloads can arrive as a single split even though each
    row is a multi-MB body whose parsing is CPU-bound; when the scan yields
    fewer partitions than there are cores, the rows are redistributed by a
    round-robin shuffle before parsing. Large inputs, which already split into
    many partitions, are left as they are. If ``df`` joins the payloads with
    something else, ``scan`` is the plain table: counting the partitions of a
    join would already run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (scan or df).rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_payloads(payloads: DataFrame, body_col: str = "response_json", scan: DataFrame | None = None) -> DataFrame:
    """Add ``_obs`` (the observations array), ``valid_json`` and ``has_bad_date``.

    ``has_bad_date`` is true when some element has a date member that is not
    a valid ``yyyy-MM-dd`` calendar date; a JSON null or absent date is not a
    fault.
    """
    parsed = parse_observation_body(body_col)
    with_parsed = spread_bodies(payloads, scan).withColumn("_parsed", parsed)
    p = F.col("_parsed")
    read = with_parsed.withColumn("valid_json", is_valid_json(p, body_col)).withColumn(
        "_obs", F.when(F.col("valid_json"), observation_elements(p, body_col)))
    return read.select(
        *[c for c in payloads.columns], "valid_json", "_obs",
        element_count(F.col("_obs"), F.col("valid_json")).alias("element_count"),
    ).withColumn(
        "has_bad_date",
        F.coalesce(F.exists(F.col("_obs"), _bad_date), F.lit(False)),
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Per landed observation response: whether it can be stored, and why not.

    It can if it came with status 200 and a well-formed JSON body. Each body is
    parsed once, and the rows are spread over all cores for that. The result has no
    bodies, so jobs write it and take everything else from there.
    """
    landed = spread_bodies(responses.filter(F.col("endpoint") == F.lit(OBS_ENDPOINT)), scan=responses)
    ok_status = F.coalesce(F.col("http_status_code") == F.lit(200), F.lit(False))

    def read(parsed: Column) -> Column:
        valid = is_valid_json(parsed, "body")
        return F.struct(valid.alias("valid"), element_count(observation_elements(parsed, "body"), valid).alias("n"))

    # A function of an array's only element uses the parsed body several times without parsing it again.
    found = F.when(ok_status, F.transform(F.array(parse_observation_body("body")), read)[0])
    r = landed.select("response_id", "fetch_id", "fetched_ts_utc", "series_id", "http_status_code", "source_url", found.alias("_r"))
    stored = F.coalesce(F.col("_r.valid"), F.lit(False))
    error = (
        F.when(F.col("_r").isNull(), F.concat(F.lit("HTTP status "), F.coalesce(F.col("http_status_code").cast("string"), F.lit("NULL")),
                                              F.lit(" for "), F.coalesce(redact_api_key("source_url"), F.lit(""))))
        .when(~stored, F.lit("Response body is not valid JSON"))
    )
    return r.select("response_id", "fetch_id", "fetched_ts_utc", "series_id", "http_status_code",
                    stored.alias("stored"), F.coalesce(F.col("_r.n"), F.lit(0)).alias("element_count"), error.alias("error"))


def bronze_rows(responses: DataFrame, outcomes: DataFrame, max_raw_id: int = 0) -> DataFrame:
    """Payload rows for the responses that ``outcomes`` lists as stored.

    A response landed twice is stored twice. ``raw_id`` is ``max_raw_id +
    response_id``: unique, above every stored id and independent of row order or
    partitioning, so no global numbering pass is needed. Key values in URLs are
    replaced with ``***``. Bodies are copied where they are, without parsing.
    """
    stored = broadcast_if_small(outcomes.filter("stored").select("response_id", "element_count"))
    return responses.filter(F.col("endpoint") == F.lit(OBS_ENDPOINT)).join(stored, "response_id").select(
        (F.lit(int(max_raw_id)).cast("bigint") + F.col("response_id")).alias("raw_id"),
        F.col("fetch_id").alias("run_id"),
        F.col("fetched_ts_utc").alias("ingestion_ts_utc"),
        "series_id",
        redact_api_key("source_url").alias("source_url"),
        "http_status_code",
        F.col("element_count").alias("api_observation_count"),
        F.col("body").alias("response_json"),
    )


def flatten_observations(payloads: DataFrame) -> DataFrame:
    """One row per observations element with a valid date, keeping lineage.

    Payloads that are not valid JSON give no rows; elements with no date or a
    JSON null date are dropped, as are elements whose date is not a valid
    calendar date (those make their run fail elsewhere). ``position`` is the
    element's 0-based index; repeated dates stay separate rows.
    """
    # The array of an invalid body is null. An outer explode keeps Spark from filtering on the
    # parsed array below the repartition, where all bodies would be parsed a first time.
    exploded = parse_payloads(payloads).select(
        "raw_id", "run_id", "series_id", "ingestion_ts_utc",
        F.posexplode_outer("_obs").alias("position", "_e"),
    )
    return exploded.select(
        "raw_id", "run_id", "series_id", "ingestion_ts_utc",
        F.col("position").cast("int").alias("position"),
        strict_date(F.col("_e.date")).alias("observation_date"),
        F.col("_e.value").alias("value_text"),
    ).filter(F.col("observation_date").isNotNull())


def catalog_frequency(catalog: DataFrame) -> DataFrame:
    """One frequency per catalogued series: the alphabetically smallest listed."""
    return catalog.groupBy("series_id").agg(F.min("native_frequency").alias("_cat_freq"))


def type_observations(flat: DataFrame, catalog: DataFrame) -> DataFrame:
    """Type flattened rows: ``'.'`` is missing, other text is converted
    leniently (NULL, not missing, when it is not a number), and the series'
    catalog frequency is attached, ``U`` when the catalog lacks the series.

    The catalog side is one row per series; it is broadcast after a row-count
    check, and joined with a shuffle beyond that size.
    """
    freq = catalog_frequency(catalog)
    joined = flat.join(broadcast_if_small(freq), on="series_id", how="left")
    return joined.select(
        *[c for c in flat.columns if c != "value_text"],
        parse_value("value_text").alias("observation_value"),
        is_missing_marker("value_text").alias("is_missing"),
        F.coalesce(F.col("_cat_freq"), F.lit("U")).alias("native_frequency"),
    )


def payload_faults(payloads: DataFrame) -> DataFrame:
    """Payloads that would make their run fail: ``invalid_json`` or ``invalid_date``."""
    p = parse_payloads(payloads)
    reason = F.when(~F.col("valid_json"), F.lit("invalid_json")).when(
        F.col("has_bad_date"), F.lit("invalid_date"))
    return p.select("raw_id", "run_id", "series_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def payload_count_mismatch(payloads: DataFrame) -> DataFrame:
    """Payloads whose recorded element count is NULL or disagrees with the body."""
    p = parse_payloads(payloads)
    return p.select(
        "raw_id", "run_id", "series_id", "api_observation_count", "element_count"
    ).filter(
        F.col("api_observation_count").isNull()
        | (F.col("api_observation_count") != F.col("element_count"))
    )

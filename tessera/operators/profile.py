"""Source profiling from landed responses: metadata, profile and error reports.

Each series is profiled from its latest metadata response and its latest
observations response. A failing series yields an error row and never stops
the others: failures are classified per row with ``when``, not raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import STRICT_JSON, is_valid_json, observation_elements, parse_observation_body, redact_api_key, strict_date
from tessera.operators.sizing import broadcast_if_small
from tessera.sources.schemas import METADATA_BODY

META, OBS = "series", "series/observations"


def latest_responses(responses: DataFrame) -> DataFrame:
    """Latest metadata and observations response per series, side by side.

    Latest is by fetch time, then response id. Times and ids alone decide, so
    only the bodies of the latest responses are read on and shuffled.
    """
    r = responses.filter(F.col("endpoint").isin(META, OBS))
    order = F.struct("fetched_ts_utc", "response_id")
    latest = r.groupBy("series_id", "endpoint").agg(F.max(order).alias("_l")).select(F.col("_l.response_id").alias("response_id"))
    r = r.join(broadcast_if_small(latest), "response_id", "left_semi")
    resp = F.struct("http_status_code", "body", "source_url")
    g = r.groupBy("series_id").agg(
        F.max_by(F.when(F.col("endpoint") == META, resp), F.when(F.col("endpoint") == META, order)).alias("meta"),
        F.max_by(F.when(F.col("endpoint") == OBS, resp), F.when(F.col("endpoint") == OBS, order)).alias("obs"),
    )
    return g


def _first_text(a, b):
    return F.when(a.isNull() | (a == F.lit("")), b).otherwise(a)


def _metadata_columns(meta_parsed):
    first = F.try_element_at(meta_parsed["seriess"], F.lit(1))
    return first, [
        first["title"].alias("metric_name"),
        _first_text(first["frequency_short"], first["frequency"]).alias("native_frequency"),
        first["units"].alias("units"),
        _first_text(first["seasonal_adjustment_short"], first["seasonal_adjustment"]).alias("seasonal_adjustment"),
    ]


def _classified(responses: DataFrame) -> DataFrame:
    latest = latest_responses(responses)
    meta_parsed = F.from_json(F.col("meta.body"), METADATA_BODY, STRICT_JSON)
    obs_parsed = parse_observation_body(F.col("obs.body"))
    df = latest.select("series_id", "meta", "obs", meta_parsed.alias("_m"), obs_parsed.alias("_o"))
    meta_ok_status = F.coalesce(F.col("meta.http_status_code") == 200, F.lit(False))
    obs_ok_status = F.coalesce(F.col("obs.http_status_code") == 200, F.lit(False))
    meta_json = is_valid_json(F.col("_m"), F.col("meta.body"))
    obs_json = is_valid_json(F.col("_o"), F.col("obs.body"))
    seriess_n = F.coalesce(F.size(F.col("_m.seriess")), F.lit(0))
    sid = F.col("series_id")
    error_type = (
        F.when(F.col("meta").isNull() | ~meta_ok_status, F.lit("HTTPError"))
        .when(~meta_json, F.lit("JSONDecodeError"))
        .when(seriess_n == 0, F.lit("ValueError"))
        .when(F.col("obs").isNull() | ~obs_ok_status, F.lit("HTTPError"))
        .when(~obs_json, F.lit("JSONDecodeError"))
    )
    status_text = lambda side: F.concat(
        F.lit("HTTP "), F.coalesce(F.col(f"{side}.http_status_code").cast("string"), F.lit("missing")),
        F.lit(" for url: "), F.coalesce(F.col(f"{side}.source_url"), F.lit("")))
    message = (
        F.when(F.col("meta").isNull(), F.concat(F.lit("No metadata response for series "), sid))
        .when(~meta_ok_status, F.concat(F.lit("Metadata request failed for "), sid, F.lit(": "), status_text("meta")))
        .when(~meta_json, F.concat(F.lit("Metadata body for "), sid, F.lit(" is not valid JSON")))
        .when(seriess_n == 0, F.concat(F.lit("No series metadata returned for "), sid))
        .when(F.col("obs").isNull(), F.concat(F.lit("No observations response for series "), sid))
        .when(~obs_ok_status, F.concat(F.lit("Observations request failed for "), sid, F.lit(": "), status_text("obs")))
        .when(~obs_json, F.concat(F.lit("Observations body for "), sid, F.lit(" is not valid JSON")))
    )
    return df.select("*", error_type.alias("error_type"), redact_api_key(message).alias("error_message"),
                     (meta_ok_status & meta_json & (seriess_n > 0)).alias("_meta_ok"))


def series_metadata(responses: DataFrame) -> DataFrame:
    """Title, frequency, units and adjustment from each series' latest metadata response."""
    c = _classified(responses.filter(F.col("endpoint") == META)).filter(F.col("_meta_ok"))
    _, cols = _metadata_columns(F.col("_m"))
    return c.select("series_id", *cols)


def profile_errors(responses: DataFrame) -> DataFrame:
    """Why profiling failed, per series: the first failing check wins."""
    return _classified(responses).filter(F.col("error_type").isNotNull()).select(
        "series_id", "error_type", "error_message")


def source_profile(responses: DataFrame) -> DataFrame:
    """Profile of every series whose latest responses both succeeded.

    Counts and date bounds are computed with array aggregates inside the
    series' own row: a payload is never exploded or shuffled.
    """
    c = _classified(responses).filter(F.col("error_type").isNull())
    _, cols = _metadata_columns(F.col("_m"))
    arr = F.coalesce(observation_elements(F.col("_o"), F.col("obs.body")), F.array())
    dates = F.filter(F.transform(arr, lambda e: strict_date(e["date"])), lambda d: d.isNotNull())
    n = F.size(arr).cast("bigint")
    missing = F.size(F.filter(arr, lambda e: F.coalesce(e["value"] == F.lit("."), F.lit(False)))).cast("bigint")
    pct = F.when(n > 0, F.bround(F.lit(100.0) * missing / n, 4)).otherwise(F.lit(0.0))
    return c.select(
        "series_id", *cols,
        F.array_min(dates).alias("start_date"), F.array_max(dates).alias("end_date"),
        n.alias("obs_count"), missing.alias("missing_count"), pct.cast("double").alias("missing_pct"),
    )

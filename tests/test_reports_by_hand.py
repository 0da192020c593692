"""Reports and checks on a few rows each, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from tessera.operators import audit, ingest, profile, quality
from tessera.sources.schemas import TABLES

JAN, FEB, MAR, APR = 20240131, 20240229, 20240331, 20240430


def table(spark, name, *rows):
    """Rows of a declared table; columns that are not given are null."""
    fields = TABLES[name].fields
    typed = [tuple(Decimal(str(r[f.name])) if f.dataType.typeName() == "decimal" and r.get(f.name) is not None else r.get(f.name)
                   for f in fields) for r in rows]
    return spark.createDataFrame(typed, TABLES[name])


def obs(series, date, value=1, **more):
    row = dict(series_id=series, observation_date=date and dt.date.fromisoformat(date), observation_value=value, is_missing=False,
               native_frequency="D", run_id="r", ingestion_ts_utc=dt.datetime(2024, 5, 1))
    return row | more


def plain(df, *order):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.orderBy(*order).collect()]


def test_constraint_check(spark):
    rows = [obs("A", "2024-01-01"), obs("A", "2024-01-01"), obs("B", None), obs("B", None), obs("x" * 51, "2024-01-01"),
            obs("é" * 50, "2024-01-01"), obs(None, "2024-01-01"), obs("C", "2024-01-01", native_frequency="f" * 21, run_id=None)]
    at = dt.datetime(2024, 1, 1)
    dim = [dict(series_id="A", series_name="n" * 255, native_frequency="D", units="é" * 100, last_refreshed_ts_utc=at),
           dict(series_id="A", series_name="n" * 256, native_frequency="D", last_refreshed_ts_utc=at),
           dict(series_id="B", native_frequency="D", source="s" * 101)]
    got = quality.constraint_check(table(spark, "observations", *rows), table(spark, "series_dim", *dim)).collect()
    assert len(got) == len({(r.table_name, r.rule) for r in got}) == 18
    assert {(r.table_name, r.rule): r.violations for r in got if r.violations} == {
        ("observations", "not_null:series_id"): 1, ("observations", "not_null:observation_date"): 2,
        ("observations", "not_null:run_id"): 1, ("observations", "unique:series_id,observation_date"): 2,
        ("observations", "max_length:series_id"): 1, ("observations", "max_length:native_frequency"): 1,
        ("series_dim", "not_null:series_name"): 1, ("series_dim", "not_null:last_refreshed_ts_utc"): 1,
        ("series_dim", "unique:series_id"): 2, ("series_dim", "max_length:series_name"): 1,
        ("series_dim", "max_length:source"): 1}


def day(d):
    sunday = d - dt.timedelta((d.weekday() + 1) % 7)
    return (int(d.strftime("%Y%m%d")), d, d.year, (d.month + 2) // 3, d.month, d.strftime("%B"), sunday,
            (d + dt.timedelta(1)).day == 1)


def test_payload_count_mismatch(spark):
    two = '{"observations": [{"date": "2024-01-01", "value": "1"}, {"date": "2024-01-02", "value": "."}]}'
    payloads = table(spark, "payloads", *(dict(raw_id=i, run_id="r", series_id="A", api_observation_count=n, response_json=body)
                                          for i, (n, body) in enumerate(((2, two), (3, two), (None, two), (0, "{}"), (1, "not JSON")))))
    got = {r.raw_id: (r.api_observation_count, r.element_count) for r in ingest.payload_count_mismatch(payloads).collect()}
    assert got == {1: (3, 2), 2: (None, 2), 4: (1, 0)}


def test_monthly_means_against_the_fact(spark):
    rows = table(spark, "observations", obs("DGS10", "2024-01-01", 1), obs("DGS10", "2024-01-02", 2), obs("DGS10", "2024-01-03", None, is_missing=True),
                 obs("DGS2", "2024-01-03", 9), obs("DGS10", "2024-03-01", 3))
    fact = table(spark, "monthly_fact", dict(month_key=JAN, dgs10_avg=1.500001), dict(month_key=FEB), dict(month_key=APR, dgs10_avg=1))
    assert plain(quality.reconcile_monthly_avg(rows, fact), "month_key") == [
        (JAN, 1.5, 1.500001, -0.000001, True), (FEB, None, None, None, True), (MAR, 3.0, None, None, False), (APR, None, 1.0, None, False)]


def test_month_average_beside_last_value(spark):
    rows = table(spark, "observations", obs("A", "2024-02-01", 1), obs("A", "2024-02-05", 4), obs("A", "2024-02-05", 2),
                 obs("A", "2024-02-06", None, is_missing=True), obs("A", "2024-03-01", 50), obs("a", "2024-02-01", 7), obs("B", "2024-01-31", 7))
    assert plain(quality.month_avg_vs_last(rows, ["A", "B"], 2024, 2), "series_id") == [
        ("A", 2.333333, 4.0, dt.date(2024, 2, 1), dt.date(2024, 2, 5), 3)]


def test_checks_of_observations(spark):
    rows = table(spark, "observations", obs("UNRATE", "2024-01-01"), obs("UNRATE", "2024-01-01", None, is_missing=True), obs("UNRATE", "2024-02-01", None),
                 obs("UNRATE", None), obs("UNRATE", None), obs("unrate", "2024-01-01"), obs("A", "2024-01-01", None, is_missing=None))
    assert plain(quality.monthly_grain_check(rows), "month_key") == [("UNRATE", JAN, 2, 1), ("UNRATE", FEB, 1, 0)]
    assert [r.month_key for r in quality.monthly_grain_check(rows, month_end=dt.date(2024, 2, 29)).collect()] == [FEB]
    assert quality.null_dates(rows).count() == 2
    assert quality.missing_flag_mismatch(rows).first()[0] == 1
    assert quality.missing_flag_mismatch(rows.limit(0)).first()[0] == 0


def test_staged_rows_still_in_silver(spark):
    tracked = lambda i, run, status, n: dict(silver_load_tracker_id=i, run_id=run, pipeline_name="load_silver_from_bronze", status=status, total_rows_staged=n)
    tracker = table(spark, "load_tracker", tracked(1, "a", "SUCCESS", 9), tracked(2, "a", "SUCCESS", 3), tracked(3, "a", "FAILED", None),
                    tracked(4, "b", "SUCCESS", None), tracked(5, "c", "FAILED", 1), tracked(6, "d", "SUCCESS", 2))
    rows = table(spark, "observations", *(obs("A", "2024-01-01", run_id=run) for run in "aabc"))
    assert plain(audit.load_count_reconcile(rows, tracker), "run_id") == [("a", 3, 2, -1), ("b", None, 1, None), ("d", 2, 0, -2)]


def test_recent_runs(spark):
    log = table(spark, "run_log", *(dict(run_log_id=i, pipeline_name=p, run_id="r") for i, p in enumerate("xyxyz")))
    assert [r.run_log_id for r in audit.recent_runs(log, 2, ["x", "y"]).collect()] == [3, 2]
    assert [r.run_log_id for r in audit.recent_runs(log, 9, []).collect()] == [4, 3, 2, 1, 0]


def test_source_profiles(spark):
    about = lambda title: '{"seriess": [{"title": "%s", "frequency_short": "", "frequency": "Daily", "units": "%%"}]}' % title
    values = '{"observations": [{"date": "2024-01-02", "value": "1"}, {"date": "2024-01-01", "value": "."}]}'
    given = [("A", "series", 200, about("Newer")), ("A", "series", 200, about("Older")), ("A", "series/observations", 200, values),
             ("B", "series", 404, None), ("C", "series", 200, "<html>"), ("D", "series", 200, '{"seriess": []}'), ("E", "series", 200, about("E")),
             ("F", "series/observations", 200, values), ("A", "other", 500, None)]
    responses = table(spark, "responses", *(
        dict(response_id=i, fetch_id="f", fetched_ts_utc=dt.datetime(2024, 1, 30 - i), series_id=s, endpoint=e, http_status_code=c, body=b)
        for i, (s, e, c, b) in enumerate(given)))
    assert plain(profile.series_metadata(responses), "series_id") == [("A", "Newer", "Daily", "%", None), ("E", "E", "Daily", "%", None)]
    assert {r.series_id: r.error_type for r in profile.profile_errors(responses).collect()} == {
        "B": "HTTPError", "C": "JSONDecodeError", "D": "ValueError", "E": "HTTPError", "F": "HTTPError"}
    assert plain(profile.source_profile(responses), "series_id") == [
        ("A", "Newer", "Daily", "%", None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 2, 1, 50.0)]

"""Physical plans keep filters and column pruning at the Parquet scan."""

import pytest
from tessera.plans import quality, silver


def _plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_series_slice_pushes_date_bounds(spark, sf01):
    plan = _plan(quality.series_slice(spark, sf01))
    assert "GreaterThanOrEqual(observation_date" in plan
    assert "In(series_id" in plan


def test_revisions_deal_elements_by_key_once(spark, sf01):
    plan = _plan(silver.observation_revisions(spark, sf01))
    assert plan.count("Arguments: hashpartitioning(series_id") == 1


STAGED = ("series_id string, observation_date date, observation_value decimal(18,6), is_missing boolean, native_frequency string, "
          "run_id string, raw_id long, position int, first_ingestion_ts_utc timestamp_ntz")
ELEMENTS = "run_id string, raw_id long, valid_json boolean, has_bad_date boolean, observation_date date"


def _map_side(df):
    """The part of the plan that runs on the rows as they are read, before any are dealt."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    return plan.rsplit("Exchange", 1)[1]

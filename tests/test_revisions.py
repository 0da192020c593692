"""Revisions between bronze runs against a brute-force replay of the typed rows."""

from collections import defaultdict

from tessera.plans import silver
from tessera.sources.tables import read_table


def test_revisions_match_brute_force(spark, sf01):
    payloads = read_table(spark, sf01, "payloads")
    first_ts = {r.run_id: r.t for r in payloads.groupBy("run_id").agg({"ingestion_ts_utc": "min"})
                .withColumnRenamed("min(ingestion_ts_utc)", "t").collect()}
    typed = silver.observations_typed(spark, sf01).collect()
    versions = defaultdict(dict)  # key -> run -> ((raw_id, position), (value, missing))
    for r in typed:
        key = (r.series_id, r.observation_date)
        cur = versions[key].get(r.run_id)
        rank = (r.raw_id, r.position)
        if cur is None or rank > cur[0]:
            versions[key][r.run_id] = (rank, (r.observation_value, r.is_missing))
    expected = {}
    for key, runs in versions.items():
        ordered = [runs[run][1] for run in sorted(runs, key=lambda x: (first_ts[x], x))]
        revisions = sum(1 for a, b in zip(ordered, ordered[1:]) if a != b)
        if revisions:
            expected[key] = (len(ordered), revisions, ordered[0], ordered[-1])
    got = {(r.series_id, r.observation_date): (r.runs_seen, r.revisions, (r.first_value, r.first_missing),
                                               (r.latest_value, r.latest_missing))
           for r in silver.observation_revisions(spark, sf01).collect()}
    assert got == expected

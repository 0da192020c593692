"""Copying stored tables without API keys. All keys here are made up for the test."""

import glob

from tessera.operators import audit
from tessera.plans.audit import copy_without_keys
from tessera.session import new_work_root
from tessera.sources.tables import Warehouse, read_table


def _scan(wh):
    return audit.leaked_key_scan(*map(wh.read, ("payloads", "responses", "run_log", "load_tracker")))


def test_copies_lose_their_keys_and_nothing_else(spark, sf001):
    texts = [None, "", "no key", "https://a.test/x?api_key=***&b=1", "GET x?API_KEY=made-up1&b=2 failed,\tthen ?api_key=made-up2 Again",
             "api_key=", "api_key=***made-up3"]
    old, new, again = (Warehouse(spark, new_work_root(spark, "keys"), seed=seed) for seed in (sf001, None, None))
    log = read_table(spark, sf001, "run_log").limit(1).first().asDict()
    rows = [log | {"run_log_id": i, "message": text} for i, text in enumerate(texts)]
    old.overwrite("run_log", spark.createDataFrame([tuple(r.values()) for r in rows], old.read("run_log").schema))
    found = {(r.table_name, r.row_id, r.column_name) for r in _scan(old).collect()}

    changed = copy_without_keys(old, new).collect()
    assert {(r.table_name, r.row_id, r.column_name) for r in changed} == found and len(changed) == len(found)
    assert {r.row_id: r.clean_text for r in changed if r.table_name == "run_log"} == {
        4: "GET x?API_KEY=***&b=2 failed,\tthen ?api_key=*** Again", 6: "api_key=***"}
    assert _scan(new).count() == 0
    assert copy_without_keys(new, again).count() == 0
    for name, _, column in audit.KEY_TEXTS:
        before, after = old.read(name), new.read(name)
        assert before.count() == after.count() and before.drop(column).exceptAll(after.drop(column)).count() == 0
    kept = {r.run_log_id: r.message for r in new.read("run_log").collect()}
    assert [kept[i] for i in range(4)] == texts[:4] and kept[5] == "api_key="
    files = glob.glob(f"{new.root}/**/*.parquet", recursive=True)
    assert files and not any(b"made-up" in open(f, "rb").read() for f in files)

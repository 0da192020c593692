"""Jobs over a warehouse folder.

Each public function takes ``(spark, root)``: ``root`` is a folder holding the
warehouse tables (``observations.parquet``, ``monthly_fact.parquet`` and so
on). Read-only reports return a lazy DataFrame; jobs that write take their
output folder from the session's shared folder and return what they wrote.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Plain SQL (DuckDB dialect) stating what some reports return, keyed by
    report name; the tables are referenced by their warehouse names."""
    out = {}
    for item in resources.files(__name__).joinpath("sql").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out

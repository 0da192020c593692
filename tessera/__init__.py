"""tessera: an economic time-series warehouse built on PySpark DataFrames.

Raw API responses land as JSON payloads (bronze), are typed and upserted into
long-form observations (silver), rolled up to a monthly fact with a composite
stress index (gold), and exported as dashboard datasets. Every step is a
DataFrame -> DataFrame operator so that Catalyst plans it and the same code
serves eight series or eight million.

Layout:

* ``tessera.functions``  column expressions (dates, value parsing, JSON, redaction)
* ``tessera.sources``    table schemas, readers and the versioned table store
* ``tessera.operators``  pure DataFrame operators (rollups, scores, upserts, checks)
* ``tessera.plans``      jobs that read a warehouse, run operators and write results
* ``tessera.streaming``  Structured Streaming variants of the ingest and audit jobs
"""

__version__ = "0.1.0"

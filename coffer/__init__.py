"""coffer: treasury analytics on Spark.

From raw ledger tables (balance changes, contract event logs, value transfers,
hourly prices and saved staking-rate replies) coffer builds daily balance
sheets, monthly income statements, staking-yield simulations under any number
of stake scenarios, pro-forma statements and revenue statistics, for every
registered treasury at once.

Every job is a DataFrame transformation built from Spark's own joins,
aggregates and windows; all per-treasury windows are partitioned by account so
the work spreads across a cluster.

Sub-packages:

* ``coffer.sources``   - declared schemas, readers, ingestion and registry jobs
* ``coffer.functions`` - column expressions (UTC calendar, hex payload decoding)
* ``coffer.operators`` - reusable DataFrame operators (calendars, fills, stats)
* ``coffer.plans``     - the statements and analyses composed from operators
* ``coffer.streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""Structured Streaming versions of the incremental jobs.

Every job follows one pattern inside ``foreachBatch``:

1. turn the micro-batch into fact rows with a natural key and a ``month``
   partition column (decoded sales, matched balance changes, ...);
2. append to a month-partitioned state table only the facts whose key it
   does not hold yet (an anti-join restricted to the batch's months), so a
   delivery repeated in any later batch counts once;
3. recompute the result for the months the batch touched, from the state
   table, and write them as a new version of the sink (a new folder plus a
   manifest entry); readers take each month's latest version.

Step 3 uses every fact of the batch, not only the new ones, so replaying a
batch after a failure writes the same rows again: the sink is exactly-once
without a transactional table format, and no file is ever deleted. Nothing is
dropped for lateness (there is no watermark); a late row rewrites its own
month. State lives in tables on shared storage rather than in executor
memory, so it survives executor loss and grows with the data, not with the
cluster.
"""

from coffer.streaming.jobs import (
    start_closing_balances,
    start_daily_sales,
    start_decoded_sales,
    start_income_statement,
    start_monthly_inflows,
    start_rate_replies,
    start_silence_alerts,
)

__all__ = ["start_decoded_sales", "start_daily_sales", "start_closing_balances",
           "start_monthly_inflows", "start_income_statement", "start_rate_replies", "start_silence_alerts"]

"""Sketch estimates stay within their stated error against the exact results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from coffer.plans import approx, jobs


def test_approx_daily_units_error_bound(spark, sf_dir):
    exact = jobs.daily_sales(spark, sf_dir)
    approx = jobs.approx_daily_units(spark, sf_dir)
    joined = exact.join(approx, ["account_id", "day"], "full").toPandas()
    assert joined["approx_units"].notna().all() and joined["unique_units"].notna().all()
    err = (joined["approx_units"] - joined["unique_units"]).abs()
    tight = err <= (0.05 * joined["unique_units"]).clip(lower=1)
    assert tight.mean() >= 0.99
    assert (err <= 0.2 * joined["unique_units"] + 1).all()


def test_approx_revenue_quantiles_rank_bound(spark, sf_dir):
    stmt = jobs.income_statement_frame(spark, sf_dir).where(F.col("auction_revenue_usd").isNotNull()).toPandas()
    got = jobs.approx_revenue_quantiles(spark, sf_dir).toPandas().set_index("month")
    for month, grp in stmt.groupby("month"):
        vals = sorted(grp["auction_revenue_usd"])
        n = len(vals)
        row = got.loc[month]
        assert row["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = p * (n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_units_ignore_row_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    a = jobs.approx_daily_units(spark, data_dir).orderBy("account_id", "day").collect()
    b = jobs.approx_daily_units(spark, data_dir).orderBy("account_id", "day").collect()
    assert a == b


def test_quiet_days_need_little_memory(spark):
    """A group's buffer grows with its units: no aggregate holds thousands of columns for each treasury and day."""
    sales = spark.range(100).selectExpr("id AS account_id", "DATE'2024-01-01' AS day", "hex(id) AS unit_id")
    estimates = approx.approx_daily_units(sales)
    assert {r["approx_units"] for r in estimates.collect()} == {1}
    step = estimates._jdf.queryExecution().sparkPlan()
    while not step.children().isEmpty():
        assert step.output().size() <= 10
        step = step.children().head()


def test_busy_days_ignore_row_order(spark):
    sales = spark.range(60_000, numPartitions=1).selectExpr("1 AS account_id", "DATE'2024-01-01' AS day", "hex(id) AS unit_id")
    orders = [sales, sales.sort("unit_id").coalesce(1), sales.repartition(5)]
    found = {approx.approx_daily_units(rows).first()["approx_units"] for rows in orders}
    assert len(found) == 1 and abs(found.pop() - 60_000) <= 3_000

"""Yearly accounts: every level against a plain aggregate of its sources."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from coffer.plans import jobs
from coffer.plans.annual import AMOUNTS, INCOME


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_equal_plain_sums(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    year = lambda days: pd.to_datetime(days).dt.year
    total = lambda column: column.sum(min_count=1)
    assets = jobs.daily_assets(spark, data_dir).toPandas().sort_values("day")
    statement, gains = jobs.monthly_income_statement(spark, data_dir).toPandas(), jobs.realised_gains(spark, data_dir).toPandas()
    keyed = lambda df, day: df.assign(year=year(df[day])).groupby(["account_id", "year"])
    years = pd.concat([keyed(assets, "day")["assets"].apply(lambda a: a.iloc[-1]).rename("closing_assets"),
                       keyed(statement, "month")[INCOME].agg(total),
                       keyed(gains, "block_timestamp")["gain_usd"].agg(total).rename("realised_gain_usd")], axis=1).reset_index()
    before = years[["account_id", "year", "closing_assets"]].assign(year=years["year"] + 1).rename(columns={"closing_assets": "opening_assets"})
    symbols = spark.read.parquet(os.path.join(data_dir, "treasuries.parquet")).select("account_id", "symbol").toPandas()
    years = years.merge(before, on=["account_id", "year"], how="left").merge(symbols, on="account_id")

    found = jobs.annual_accounts(spark, data_dir).toPandas()
    for level, keys in {"treasury": ["year", "symbol", "account_id"], "symbol": ["year", "symbol"], "all": ["year"]}.items():
        expected = years.groupby(keys)[AMOUNTS].agg(total).join(years.groupby(keys).size().rename("n_treasuries"))
        got = found[found["level"] == level].set_index(keys)
        assert got.index.is_unique and len(got) == len(expected)
        pd.testing.assert_frame_equal(got[expected.columns].sort_index(), expected.sort_index(), check_dtype=False, check_index_type=False, rtol=1e-9)
    assert found.loc[found["level"] == "all", ["symbol", "account_id"]].isna().all().all()

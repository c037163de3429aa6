"""Edge cases of the operators and column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from coffer.functions.hexwords import decode_uint, hex_word, is_hex_word, payload_well_formed
from coffer.operators import (
    date_spine,
    describe_columns,
    equal_width_histogram,
    forward_fill,
    gap_days,
    max_and_mean_of_rest,
    fill_months,
)
from coffer.sources.rates import daily_rates, ingest_rate_replies
from coffer.sources.schemas import RATE_REPLIES


def _word(v: int) -> str:
    return format(v, "064x")


def test_decode_uint_limits(spark):
    words = [_word(2 ** 64), _word(10 ** 38 - 1), _word(10 ** 38), "z" * 64, _word(5)[:60], None,
             _word(255).upper()]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.v for r in df.select(decode_uint(F.col("w")).alias("v")).collect()]
    assert got[:3] == [decimal.Decimal(2 ** 64), decimal.Decimal(10 ** 38 - 1), None]
    assert got[3:6] == [None, None, None]
    assert got[6] == decimal.Decimal(255)


def test_hex_word_positions_and_validity(spark):
    data = "0x" + _word(7) + _word(8) + _word(9)
    df = spark.createDataFrame([(data,), ("0x" + _word(1)[:10],), (None,)], "data string")
    rows = df.select(hex_word("data", 2).alias("w2"), is_hex_word(hex_word("data", 0)).alias("ok"),
                     payload_well_formed("data").alias("well")).collect()
    assert rows[0].w2 == _word(9) and rows[0].ok and rows[0].well
    assert rows[1].ok is False and rows[1].well is False
    assert rows[2].ok is False and rows[2].well is False


def test_date_spine_start_after_as_of_keeps_one_row(spark):
    accounts = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 2, 27))],
                                     "account_id long, start_date date")
    got = date_spine(accounts, dt.date(2024, 2, 29)).groupBy("account_id").agg(F.count("*").alias("n"),
                                                                              F.min("day").alias("d"))
    rows = {r.account_id: (r.n, r.d) for r in got.collect()}
    assert rows == {1: (1, dt.date(2024, 3, 1)), 2: (3, dt.date(2024, 2, 27))}


def test_months_are_filled_with_zeros_in_place(spark):
    df = spark.sql("""SELECT * FROM VALUES (1, DATE'2024-01-01', 5.0D), (1, DATE'2024-04-01', NULL), (2, DATE'2023-12-01', 1.0D)
                      AS t(k, month, v)""")
    found = [(r.k, r.month.isoformat(), r.v) for r in fill_months(df, ["k"], ["v"]).orderBy("k", "month").collect()]
    assert found == [(1, "2024-01-31", 5.0), (1, "2024-02-29", 0.0), (1, "2024-03-31", 0.0), (1, "2024-04-30", 0.0),
                     (2, "2023-12-31", 1.0)]


def test_histogram_of_one_huge_value_is_in_the_last_bin(spark):
    df = spark.sql("SELECT 1 AS k, 1e20D AS x")
    counts = [r.n for r in equal_width_histogram(df, ["k"], "x").orderBy("bin").collect()]
    assert counts == [0] * 19 + [1]


def test_forward_fill_keeps_leading_nulls(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 5.0), (1, 3, None), (2, 1, None)], "k int, t int, v double")
    got = sorted(forward_fill(df, ["k"], "t", ["v"]).collect())
    assert [r.v for r in got] == [None, 5.0, 5.0, None]


def test_describe_matches_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1, float(x)) for x in (1, 2, 3, 10)], "k int, x double")
    r = describe_columns(df, ["k"], ["x"]).first()
    assert (r.n, r.mean, r.min, r.max) == (4, 4.0, 1.0, 10.0)
    assert r.std == pytest.approx(4.0824829, rel=1e-7)
    assert (r.q25, r.q50, r.q75) == pytest.approx((1.75, 2.5, 4.75))


def test_describe_single_value_has_no_std(spark):
    r = describe_columns(spark.createDataFrame([(1, 3.0)], "k int, x double"), ["k"], ["x"]).first()
    assert r.n == 1 and r.std is None


def test_histogram_bins_and_constant_input(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 5.0), (1, 10.0), (2, 5.0), (2, 5.0), (2, 5.0), (2, None)],
                               "k int, x double")
    h = equal_width_histogram(df, ["k"], "x", 20).collect()
    one = {r.bin: r.n for r in h if r.k == 1}
    two = {r.bin: r for r in h if r.k == 2}
    assert len(one) == 20 and len(two) == 20
    assert {b for b, n in one.items() if n} == {1, 11, 20}
    assert two[11].n == 3 and two[11].bin_lo == pytest.approx(5.0) and two[1].bin_lo == pytest.approx(4.5)
    assert sum(r.n for r in two.values()) == 3


def test_max_and_mean_of_rest_excludes_all_ties(spark):
    df = spark.createDataFrame([(1, x) for x in (1.0, 2.0, 6.0, 9.0, 9.0)] + [(2, 4.0), (2, 4.0)],
                               "k int, x double")
    got = {r.k: (r.max_value, r.mean_excluding_max) for r in max_and_mean_of_rest(df, ["k"], "x").collect()}
    assert got == {1: (9.0, 3.0), 2: (4.0, None)}


def test_gap_days_run_lengths(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 7)]
    df = spark.createDataFrame([("A", d) for d in days], "s string, day date")
    got = {r.day.day: r.gap_days for r in gap_days(df, ["s"]).collect()}
    assert got == {3: 2, 4: 2, 6: 1}


def test_rate_replies_newest_wins_and_errors_add_nothing(spark):
    utc = dt.timezone.utc
    rows = [
        (1, dt.datetime(2024, 1, 2, tzinfo=utc), {"rows": [{"time": "2024-01-01 10:00:00.000 UTC", "apr_instant": 3.0},
                                                        {"time": "bad time", "apr_instant": 1.0}]}, None),
        (2, dt.datetime(2024, 1, 3, tzinfo=utc), {"rows": [{"time": "2024-01-01T10:00:00Z", "apr_instant": 5.0},
                                                        {"time": "2024-01-01T12:00:00Z", "apr_instant": 3.0}]}, None),
        (3, dt.datetime(2024, 1, 4, tzinfo=utc), None, {"message": "upstream unavailable"}),
    ]
    obs, quarantined = ingest_rate_replies(spark.createDataFrame(rows, RATE_REPLIES))
    got = {r.obs_time.hour: (r.apr_instant, r.reply_id) for r in obs.collect()}
    assert got == {10: (5.0, 2), 12: (3.0, 2)}
    assert quarantined.count() == 1
    day = daily_rates(obs).first()
    assert (day.apr, day.n_obs) == (4.0, 2)
    assert day.apr_daily == pytest.approx(4.0 / 100 / 365)


def test_saved_replies_flatten_and_skip_errors(spark, tmp_path):
    from pyspark.sql import types as T

    from coffer.sources.replies import parse_reply_text, read_result_rows
    # Made-up replies: one error envelope and one reply with two rows.
    texts = ['{"error": {"message": "not yet completed"}}',
             '{"result": {"rows": [{"day": "2024-01-01", "assets": 1.5}, {"day": "2024-01-02", "assets": 2.5}]}}']
    folder = tmp_path / "replies"
    folder.mkdir()
    (folder / "part.json").write_text("\n".join(texts) + "\n")
    row = T.StructType([T.StructField("day", T.StringType()), T.StructField("assets", T.DoubleType())])
    got = sorted((r.day, r.assets) for r in read_result_rows(spark, str(folder), row).collect())
    assert got == [("2024-01-01", 1.5), ("2024-01-02", 2.5)]
    as_text = spark.createDataFrame([(t,) for t in texts], "body string")
    assert parse_reply_text(as_text, "body", row).count() == 2


def test_filter_symbol_is_exact(spark):
    from coffer.plans.prices import filter_symbol
    df = spark.createDataFrame([("WCOIN", 1.0), ("wcoin", 2.0), ("GOVR", 3.0)], "symbol string, price double")
    assert [r.price for r in filter_symbol(df, ["WCOIN"]).collect()] == [1.0]


def test_gap_days_across_years(spark):
    days = [dt.date(2023, 12, 30), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    got = {r.day: r.gap_days for r in gap_days(df, []).collect()}
    assert got[dt.date(2023, 12, 31)] == 2 and got[dt.date(2024, 1, 1)] == 2
    assert got[dt.date(2025, 12, 31)] == (dt.date(2026, 1, 1) - dt.date(2024, 1, 3)).days - 1
    assert len(got) == 2 + (dt.date(2026, 1, 1) - dt.date(2024, 1, 3)).days - 1

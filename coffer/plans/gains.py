"""Realised gains: coins sent, against their value when they were received, first in, first out.

Coins have places in line. A treasury's receipts fill the line end to end, and
the coins it sends take their places from the front, so a transfer out is
matched with the receipts whose stretch of the line it covers. Coins sent
beyond those held take no place: what is uncovered so far is the highest
excess of coins sent over coins received up to now.

A busy treasury may hold a large share of all transfers. Running totals are
therefore taken within a day and then over the days before it, and lines are
matched within the stretch of one day's receipts: no task ever orders the
whole history of a treasury, only its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from coffer.functions.calendar import utc_date

#: Coins are counted in units of 10^-9, as whole numbers, so that sums are exact.
UNIT_DIGITS = 9
ORDER = ["block_timestamp", "block_number", "tx_hash", "trace_index"]


def _units(coins: Column) -> Column:
    return F.translate(coins.cast(f"decimal(38,{UNIT_DIGITS})").cast("string"), ".", "").cast("decimal(38,0)")


def _coins(units: Column) -> Column:
    return units.cast("double") / 10 ** UNIT_DIGITS


def _or_zero(units: Column) -> Column:
    return F.coalesce(units, F.lit(0)).cast("decimal(38,0)")


def places_in_line(valued: DataFrame) -> DataFrame:
    """Successful transfers of ``transfers.value_transfers`` with the end of the stretch of the line that each fills or takes.

    Transfers to itself and those that round to no coins are left out. Adds
    day, units, covered (units taken from coins held; all units of a receipt)
    and line_end.
    """
    moves = (valued.where((F.col("tx_status") == "SUCCESS") & ~F.col("to_itself"))
             .select("account_id", "direction", *ORDER, "price", utc_date("block_timestamp").alias("day"), _units(F.col("value")).alias("units"))
             .where("units > 0"))
    in_day = Window.partitionBy("account_id", "day").orderBy(*ORDER)
    so_far, earlier = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(Window.unboundedPreceding, -1)
    side = lambda direction: _or_zero(F.when(F.col("direction") == direction, F.col("units")))
    local = (moves.withColumns({"_in": F.sum(side("in")).over(so_far), "_out": F.sum(side("out")).over(so_far)})
             .withColumn("_excess", F.col("_out") - F.col("_in"))
             .withColumns({"_peak": F.max("_excess").over(so_far), "_peak_before": F.max("_excess").over(earlier)}))

    days_before = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (local.groupBy("account_id", "day").agg(F.max("_in").alias("_day_in"), F.max("_out").alias("_day_out"), F.max("_peak").alias("_day_peak"))
            .withColumns({"_in_before": _or_zero(F.sum("_day_in").over(days_before)), "_out_before": _or_zero(F.sum("_day_out").over(days_before))})
            .withColumn("_day_peak", F.col("_out_before") - F.col("_in_before") + F.col("_day_peak"))
            .withColumn("_uncovered_before", F.greatest(_or_zero(F.max("_day_peak").over(days_before)), _or_zero(F.lit(0))))
            .select("account_id", "day", "_in_before", "_out_before", "_uncovered_before"))

    start = F.col("_out_before") - F.col("_in_before")
    uncovered = lambda peak: F.greatest(F.col("_uncovered_before"), start + F.col(peak))  # NULL peaks are ignored
    received = F.col("direction") == "in"
    return (local.join(days, ["account_id", "day"])
            .withColumns({"_uncovered": uncovered("_peak"), "_already": uncovered("_peak_before")})
            .select("account_id", "direction", *ORDER, "price", "day", "units",
                    F.when(received, F.col("units")).otherwise(F.col("units") - F.col("_uncovered") + F.col("_already")).alias("covered"),
                    F.when(received, F.col("_in_before") + F.col("_in"))
                    .otherwise(F.col("_out_before") + F.col("_out") - F.col("_uncovered")).alias("line_end")))


def _stretches(line: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Receipts and transfers out with ``stretch``, the day whose receipts fill the place where each ends."""
    held = line.where("covered > 0")
    receipts = held.where("direction = 'in'").withColumn("stretch", F.col("day"))
    ends = (held.groupBy("account_id", "direction", "day").agg(F.max("line_end").alias("line_end")))
    # From the back of the line: the receipts' day around each day of sending, and the reverse.
    back = Window.partitionBy("account_id").orderBy(F.desc("line_end"), "direction").rowsBetween(Window.unboundedPreceding, 0)
    day_of = lambda direction, value: F.last(F.when(F.col("direction") == direction, value), ignorenulls=True).over(back)
    met = (ends.select("account_id", day_of("out", F.col("day")).alias("day"), day_of("in", F.struct("line_end", F.col("day").alias("stretch"))).alias("end"))
           .where("day is not null").groupBy("account_id", "day").agg(F.collect_set("end").alias("_ends")))
    sent = (held.where("direction = 'out'").join(met, ["account_id", "day"])
            .withColumn("stretch", F.array_min(F.filter("_ends", lambda e: e["line_end"] >= F.col("line_end")))["stretch"]).drop("_ends"))
    return receipts, sent


def match_lots(line: DataFrame) -> DataFrame:
    """Which receipts each transfer out took its coins from.

    Columns: account_id, sent and received (tx_hash, trace_index of the two
    transfers), units, received_price.
    """
    receipts, sent = _stretches(line)
    transfer = F.struct("tx_hash", "trace_index")
    lots, takers = F.struct(transfer.alias("id"), F.col("price")), transfer
    marks = (receipts.select("account_id", "stretch", "line_end", "units", lots.alias("lot"), F.lit(None).cast("struct<tx_hash:string,trace_index:int>").alias("taker"))
             .unionByName(sent.select("account_id", "stretch", "line_end", F.lit(None).cast("decimal(38,0)").alias("units"),
                                      F.lit(None).cast("struct<id:struct<tx_hash:string,trace_index:int>,price:double>").alias("lot"), takers.alias("taker"))))
    from_back = Window.partitionBy("account_id", "stretch").orderBy(F.desc("line_end"), F.col("lot").isNull())
    so_far = from_back.rowsBetween(Window.unboundedPreceding, 0)
    # Coins at the end of a stretch may go to the first taker of a later one.
    firsts = marks.groupBy("account_id", "stretch").agg(
        F.min_by("taker", F.when(F.col("taker").isNotNull(), F.col("line_end"))).alias("_first"),
        (F.min(F.when(F.col("lot").isNotNull(), F.col("line_end") - F.col("units")))).alias("_start"))
    later = Window.partitionBy("account_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("account_id", "stretch", "_start", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    pieces = (marks.withColumns({"_lot": F.last("lot", ignorenulls=True).over(so_far), "_taker": F.last("taker", ignorenulls=True).over(so_far),
                                 "_previous": F.lead("line_end").over(from_back)})
              .join(firsts, ["account_id", "stretch"])
              .select("account_id", F.coalesce("_taker", "_later").alias("sent"), F.col("_lot.id").alias("received"),
                      (F.col("line_end") - F.coalesce("_previous", "_start")).alias("units"), F.col("_lot.price").alias("received_price")))
    return pieces.where("sent is not null and units > 0")


def realised_gains(line: DataFrame, lots: DataFrame) -> DataFrame:
    """Gain or loss of every transfer out, from ``places_in_line`` and its ``match_lots``.

    USD figures are NULL if a price they need is NULL; coins sent beyond those
    held have no cost and bring no proceeds. Columns: account_id, tx_hash,
    trace_index, block_timestamp, coins, covered_coins, proceeds_usd, cost_usd,
    gain_usd.
    """
    costs = (lots.groupBy("account_id", "sent.tx_hash", "sent.trace_index")
             .agg(F.sum(_coins(F.col("units")) * F.col("received_price")).alias("_cost"),
                  F.bool_and(F.col("received_price").isNotNull()).alias("_priced")))
    cost = F.when(F.col("_priced").isNull(), F.lit(0.0)).when(F.col("_priced"), F.col("_cost"))
    return (line.where("direction = 'out'").join(costs, ["account_id", "tx_hash", "trace_index"], "left")
            .withColumns({"coins": _coins(F.col("units")), "covered_coins": _coins(F.col("covered")), "cost_usd": cost})
            .withColumn("proceeds_usd", F.col("covered_coins") * F.col("price"))
            .select("account_id", "tx_hash", "trace_index", "block_timestamp", "coins", "covered_coins", "proceeds_usd", "cost_usd",
                    (F.col("proceeds_usd") - F.col("cost_usd")).alias("gain_usd")))

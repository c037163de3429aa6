"""Builders of small raw tables for tests, with made-up addresses, hashes and amounts."""

from __future__ import annotations

import datetime as dt
import os

from coffer.sources import schemas

UTC = dt.timezone.utc
TREASURY = "0x" + "ab" * 20
AUCTION = "0x" + "cd" * 20
SALE_TOPIC = "0x" + "11" * 32
EXPENSE_TOPIC = "0x" + "22" * 32
WEI = 10 ** 18


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def word(value: int) -> str:
    return format(value, "064x")


def sale_data(unit: int, coins: float, buyer: int = 0) -> str:
    return "0x" + word(unit) + word(buyer) + word(int(round(coins * WEI))) + word(0)


def expense_data(coins: float) -> str:
    return "0x" + "".join(word(0) for _ in range(7)) + word(int(round(coins * WEI)))


class Tables:
    """Collects raw rows and writes them as ``<name>.parquet`` folders."""

    def __init__(self):
        self.rows = {name: [] for name in schemas.TABLES}
        self._n = 0

    def _tx(self) -> str:
        self._n += 1
        return "0x" + format(self._n, "064x")

    def treasury(self, account_id=1, start="2024-01-30", symbol="R", auction=AUCTION, name="Test Treasury"):
        self.rows["treasuries"].append((account_id, name, TREASURY.upper().replace("0X", "0x"), auction,
                                        SALE_TOPIC.upper().replace("0X", "0x"), EXPENSE_TOPIC, symbol,
                                        dt.date.fromisoformat(start)))

    def price(self, when: str, price, symbol="R", token="0x" + "99" * 20):
        self.rows["hourly_prices"].append((ts(when), symbol, token, price))

    def balance(self, when: str, bal: float, change_id=None, block=None, loaded=None):
        self._n += 1
        cid = change_id if change_id is not None else self._n
        self.rows["coin_balances"].append((cid, block if block is not None else cid, ts(when), TREASURY,
                                           0.0, bal, ts(loaded or when)))

    def log(self, when: str, address: str, topics, data, loaded=None):
        self.rows["event_logs"].append((1, ts(when), self._tx(), 0, address, topics, data, ts(loaded or when)))

    def sale(self, when: str, unit: int, coins: float, loaded=None, buyer=0, auction=AUCTION):
        self.log(when, auction, [SALE_TOPIC], sale_data(unit, coins, buyer), loaded)

    def expense(self, when: str, coins: float, loaded=None):
        self.log(when, TREASURY, [EXPENSE_TOPIC], expense_data(coins), loaded)

    def transfer(self, when: str, value: float, status="SUCCESS", loaded=None, kind="CALL", sent=False):
        ends = ("0x" + "ee" * 20, TREASURY)
        self.rows["value_traces"].append((1, ts(when), self._tx(), 0, *(ends[::-1] if sent else ends), value,
                                          status, kind, ts(loaded or when)))

    def rate_reply(self, reply_id: int, fetched: str, observations):
        rows = [{"time": t, "apr_instant": a} for t, a in observations]
        self.rows["rate_replies"].append((reply_id, ts(fetched), {"rows": rows}, None))

    def scenario(self, scenario_id: int, percent: int):
        self.rows["stake_scenarios"].append((scenario_id, percent))

    def write(self, spark, folder: str) -> str:
        for name, rows in self.rows.items():
            spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(
                os.path.join(folder, f"{name}.parquet"))
        return folder

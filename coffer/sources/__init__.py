"""Declared schemas, table readers, the treasury registry, rate replies and
the ingestion jobs that turn raw deliveries into clean tables."""

from coffer.sources.tables import (
    read_coin_balances,
    read_event_logs,
    read_hourly_prices,
    read_rate_replies,
    read_stake_scenarios,
    read_table,
    read_treasuries,
    read_value_traces,
)

__all__ = [
    "read_table", "read_treasuries", "read_event_logs", "read_coin_balances",
    "read_value_traces", "read_hourly_prices", "read_rate_replies", "read_stake_scenarios",
]

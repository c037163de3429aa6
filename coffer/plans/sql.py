"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant states what one report returns, as plain SQL over views named
after the raw tables (``treasuries``, ``event_logs``, ``coin_balances``,
``value_traces``, ``hourly_prices``, ``rate_replies``, ``stake_scenarios``).
The tests run both the Spark job and this SQL and compare the results. The
SQL follows the definitions directly (row-number picks, recursive
compounding, joins against bin edges) rather than the Spark formulation, so
the two are independent derivations. The report date is the last UTC day of
the price feed, as in the jobs.
"""

from __future__ import annotations


def _utc_day(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# 10^38 split at 2^64, for the "below 10^38" test of a 128-bit value.
_LIMIT_HI = 5421010862427522170
_LIMIT_LO = 687399551400673280
_ZEROS_32 = "0" * 32


def _decode(word: str) -> str:
    hi = f"TRY_CAST('0x' || substr({word}, 33, 16) AS UBIGINT)"
    lo = f"TRY_CAST('0x' || substr({word}, 49, 16) AS UBIGINT)"
    return (f"CASE WHEN regexp_full_match({word}, '[0-9a-fA-F]{{64}}') AND substr({word}, 1, 32) = '{_ZEROS_32}' "
            f"AND ({hi} < {_LIMIT_HI} OR ({hi} = {_LIMIT_HI} AND {lo} < {_LIMIT_LO})) "
            f"THEN CAST(CAST({hi} AS HUGEINT) * 4294967296 * 4294967296 + CAST({lo} AS HUGEINT) AS DECIMAL(38,0)) END")


def _word(n: int) -> str:
    return f"substr(data, {3 + 64 * n}, 64)"


PARAMS = f"params AS (SELECT max({_utc_day('hour')}) AS as_of FROM hourly_prices)"

REG = """reg AS (
  SELECT account_id, lower(treasury_address) AS treasury_address, lower(auction_address) AS auction_address,
         lower(sale_topic) AS sale_topic, lower(expense_topic) AS expense_topic, symbol, start_date
  FROM treasuries)"""

SPINE = """spine AS (
  SELECT account_id, symbol, start_date,
         CAST(unnest(generate_series(start_date, greatest(start_date, as_of), INTERVAL 1 DAY)) AS DATE) AS day
  FROM reg, params)"""

DAY_PRICE = f"""day_price AS (
  SELECT symbol, {_utc_day('hour')} AS day, avg(price) AS avg_price FROM hourly_prices GROUP BY 1, 2)"""

MONTH_PRICE = f"""month_price AS (
  SELECT symbol, date_trunc('month', {_utc_day('hour')}) AS month, avg(price) AS avg_price
  FROM hourly_prices GROUP BY 1, 2)"""

CHANGES = f"""changes AS (
  SELECT DISTINCT r.account_id, b.balance_change_id, b.block_number, b.block_timestamp, b.current_bal,
         {_utc_day('b.block_timestamp')} AS day
  FROM coin_balances b JOIN reg r ON b.user_address = r.treasury_address)"""

CLOSING = """closing AS (
  SELECT account_id, day, closing_bal, n_changes FROM (
    SELECT account_id, day, current_bal AS closing_bal,
           count(*) OVER (PARTITION BY account_id, day) AS n_changes,
           row_number() OVER (PARTITION BY account_id, day
                              ORDER BY block_timestamp DESC, block_number DESC, balance_change_id DESC) AS rn
    FROM changes) WHERE rn = 1)"""

SALES = f"""sale_logs AS (
  SELECT DISTINCT r.account_id, l.tx_hash, l.event_index, l.block_timestamp, l.data
  FROM event_logs l JOIN reg r ON l.contract_address = r.auction_address AND l.topics[1] = r.sale_topic),
sales AS (
  SELECT account_id, tx_hash, event_index, block_timestamp, {_utc_day('block_timestamp')} AS day,
         CASE WHEN regexp_full_match({_word(0)}, '[0-9a-fA-F]{{64}}') THEN lower({_word(0)}) END AS unit_id,
         {_decode(_word(2))} AS amount_raw
  FROM sale_logs)"""

EXPENSES = f"""expense_logs AS (
  SELECT DISTINCT r.account_id, l.tx_hash, l.event_index, l.block_timestamp, l.data
  FROM event_logs l JOIN reg r ON l.contract_address = r.treasury_address AND l.topics[1] = r.expense_topic),
expenses AS (
  SELECT account_id, tx_hash, event_index, block_timestamp, {_utc_day('block_timestamp')} AS day,
         date_trunc('month', {_utc_day('block_timestamp')}) AS month,
         {_decode(_word(7))} AS amount_raw
  FROM expense_logs)"""

INFLOWS = f"""inflows AS (
  SELECT DISTINCT r.account_id, v.tx_hash, v.trace_index, v.block_timestamp, {_utc_day('v.block_timestamp')} AS day,
         date_trunc('month', {_utc_day('v.block_timestamp')}) AS month, v.value, v.tx_status, v.trace_type
  FROM value_traces v JOIN reg r ON v.to_address = r.treasury_address)"""

DAILY_SALES = """daily_sales AS (
  SELECT account_id, day, sum(CAST(amount_raw AS DOUBLE) / 1e18) AS sale_value_coins,
         count(DISTINCT unit_id) AS unique_units
  FROM sales GROUP BY 1, 2)"""

_RUN = "OVER (PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

SHEET = f"""sheet_base AS (
  SELECT s.account_id, s.symbol, s.day, c.closing_bal, d.sale_value_coins, d.unique_units AS units_raw,
         d.account_id IS NOT NULL AS has_sales, dp.avg_price
  FROM spine s
  LEFT JOIN closing c ON c.account_id = s.account_id AND c.day = s.day
  LEFT JOIN daily_sales d ON d.account_id = s.account_id AND d.day = s.day
  LEFT JOIN day_price dp ON dp.symbol = s.symbol AND dp.day = s.day),
sheet_1 AS (
  SELECT *, last_value(closing_bal IGNORE NULLS) {_RUN} AS balance,
         coalesce(units_raw, 0) AS unique_units,
         CASE WHEN coalesce(units_raw, 0) = 0 THEN NULL
              ELSE (CASE WHEN has_sales THEN sale_value_coins ELSE 0 END) / units_raw END AS ratio
  FROM sheet_base),
sheet_2 AS (
  SELECT *, avg(ratio) OVER (PARTITION BY account_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
              AS avg_price_last_30_days,
         CAST(sum(unique_units) {_RUN} AS BIGINT) AS cumulative_units
  FROM sheet_1),
sheet_3 AS (
  SELECT *, avg_price_last_30_days * avg_price AS p,
         avg_price_last_30_days * avg_price * cumulative_units AS m
  FROM sheet_2),
sheet AS (
  SELECT account_id, day, balance * avg_price AS assets,
         last_value(p IGNORE NULLS) {_RUN} AS avg_price_last_30_days_usd,
         cumulative_units,
         -last_value(m IGNORE NULLS) {_RUN} AS equity,
         last_value(m IGNORE NULLS) {_RUN} AS market_cap
  FROM sheet_3)"""

_SHEET_CTES = (PARAMS, REG, SPINE, DAY_PRICE, CHANGES, CLOSING, SALES, DAILY_SALES, SHEET)

TREASURY_DATE_SPINE_SQL = _with(PARAMS, REG, SPINE) + "SELECT account_id, day FROM spine"

DAILY_PRICE_SQL = _with(DAY_PRICE) + "SELECT symbol, day, avg_price FROM day_price"

MONTHLY_PRICE_SQL = _with(MONTH_PRICE) + "SELECT symbol, CAST(month AS DATE) AS month, avg_price FROM month_price"

CLOSING_BALANCES_SQL = _with(REG, CHANGES, CLOSING) + "SELECT account_id, day, closing_bal, n_changes FROM closing"

FILLED_DAILY_BALANCES_SQL = _with(PARAMS, REG, SPINE, CHANGES, CLOSING) + f"""
SELECT s.account_id, s.day, last_value(c.closing_bal IGNORE NULLS)
         OVER (PARTITION BY s.account_id ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance,
       c.account_id IS NOT NULL AS changed
FROM spine s LEFT JOIN closing c ON c.account_id = s.account_id AND c.day = s.day"""

DAILY_ASSETS_SQL = _with(*_SHEET_CTES) + "SELECT account_id, day, assets FROM sheet"

DECODE_SALES_SQL = _with(REG, SALES) + """
SELECT account_id, tx_hash, event_index, block_timestamp, day, unit_id, amount_raw,
       CAST(amount_raw AS DOUBLE) / 1e18 AS amount_coins,
       unit_id IS NOT NULL AND amount_raw IS NOT NULL AS decode_ok
FROM sales"""

DECODE_EXPENSES_SQL = _with(REG, EXPENSES) + """
SELECT account_id, tx_hash, event_index, block_timestamp, day, CAST(month AS DATE) AS month, amount_raw,
       CAST(amount_raw AS DOUBLE) / 1e18 AS amount_coins, amount_raw IS NOT NULL AS decode_ok
FROM expenses"""

TREASURY_INFLOWS_SQL = _with(REG, INFLOWS) + """
SELECT account_id, tx_hash, trace_index, block_timestamp, day, CAST(month AS DATE) AS month, value,
       tx_status, trace_type
FROM inflows"""

DAILY_SALES_SQL = _with(REG, SALES, DAILY_SALES) + (
    "SELECT account_id, day, sale_value_coins, unique_units FROM daily_sales")

ROLLING_UNIT_PRICE_SQL = _with(*_SHEET_CTES) + (
    "SELECT account_id, day, unique_units, avg_price_last_30_days FROM sheet_2")

CUMULATIVE_UNITS_SQL = _with(*_SHEET_CTES) + "SELECT account_id, day, cumulative_units FROM sheet_2"

MARKET_CAP_DAILY_SQL = _with(*_SHEET_CTES) + """
SELECT account_id, day, avg_price_last_30_days_usd, cumulative_units, market_cap, equity FROM sheet"""

DAILY_BALANCE_SHEET_SQL = _with(*_SHEET_CTES) + """
SELECT account_id, day, assets, avg_price_last_30_days_usd, cumulative_units, equity, market_cap FROM sheet"""

MONTHLY_BALANCE_SHEET_SQL = _with(*_SHEET_CTES) + """
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, day, assets, avg_price_last_30_days_usd,
       cumulative_units, market_cap, equity
FROM sheet
QUALIFY row_number() OVER (PARTITION BY account_id, date_trunc('month', day) ORDER BY day DESC) = 1"""

ECOSYSTEM_DAILY_TOTALS_SQL = _with(*_SHEET_CTES) + """
SELECT day, count(*) AS n_treasuries, count(assets) AS n_valued, sum(assets) AS total_assets,
       sum(market_cap) AS total_market_cap
FROM sheet GROUP BY day"""

TOP_TREASURIES_BY_ASSETS_SQL = _with(*_SHEET_CTES) + """
SELECT day, CAST(rank AS INTEGER) AS rank, account_id, assets FROM (
  SELECT day, account_id, assets,
         row_number() OVER (PARTITION BY day ORDER BY assets DESC, account_id ASC) AS rank
  FROM sheet WHERE assets IS NOT NULL)
WHERE rank <= 10"""

PRICE_GAP_DAYS_SQL = f"""
WITH priced AS (
  SELECT symbol, min({_utc_day('hour')}) AS first_day, max({_utc_day('hour')}) AS last_day
  FROM hourly_prices WHERE price IS NOT NULL GROUP BY symbol),
cal AS (
  SELECT symbol, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM priced),
present AS (SELECT DISTINCT symbol, {_utc_day('hour')} AS day FROM hourly_prices WHERE price IS NOT NULL),
missing AS (
  SELECT c.symbol, c.day FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol = c.symbol AND p.day = c.day)),
runs AS (
  SELECT symbol, day, day - CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS INTEGER) AS grp
  FROM missing)
SELECT symbol, day, CAST(count(*) OVER (PARTITION BY symbol, grp) AS INTEGER) AS gap_days FROM runs"""

# --- income statement -------------------------------------------------------------------------

MONTHLY_AUCTIONS = """auctions AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month,
         sum(CAST(amount_raw AS DOUBLE) / 1e18) AS auction_revenue_eth, count(*) AS n_sales
  FROM sales GROUP BY 1, 2)"""

MONTHLY_INFLOWS = """monthly_inflows AS (
  SELECT account_id, CAST(month AS DATE) AS month, sum(value) AS inflow_eth, count(*) AS n_transfers
  FROM inflows GROUP BY 1, 2)"""

MONTHLY_EXPENSES = """monthly_expenses AS (
  SELECT account_id, CAST(month AS DATE) AS month, -sum(CAST(amount_raw AS DOUBLE) / 1e18) AS expenses_eth
  FROM expenses GROUP BY 1, 2)"""

ATTRIBUTED = """attributed AS (
  SELECT i.account_id, i.month, i.inflow_eth AS total_revenue_eth, a.auction_revenue_eth,
         i.inflow_eth - coalesce(a.auction_revenue_eth, 0) AS non_auction_revenue_eth,
         i.inflow_eth * mp.avg_price AS total_revenue_usd,
         coalesce(a.auction_revenue_eth, 0) * mp.avg_price AS auction_revenue_usd,
         (i.inflow_eth - coalesce(a.auction_revenue_eth, 0)) * mp.avg_price AS non_auction_revenue_usd
  FROM monthly_inflows i
  JOIN reg r ON r.account_id = i.account_id
  LEFT JOIN auctions a ON a.account_id = i.account_id AND a.month = i.month
  LEFT JOIN month_price mp ON mp.symbol = r.symbol AND mp.month = i.month)"""

STATEMENT = """statement AS (
  SELECT coalesce(a.account_id, e.account_id) AS account_id, coalesce(a.month, e.month) AS month,
         a.total_revenue_eth, a.auction_revenue_eth, a.non_auction_revenue_eth,
         a.total_revenue_usd, a.auction_revenue_usd, a.non_auction_revenue_usd,
         coalesce(e.expenses_eth, 0) AS expenses_eth,
         coalesce(e.expenses_eth * mp.avg_price, 0) AS expenses_usd,
         coalesce(a.total_revenue_eth, 0) + coalesce(e.expenses_eth, 0) AS net_income_eth,
         coalesce(a.total_revenue_usd, 0) + coalesce(e.expenses_eth * mp.avg_price, 0) AS net_income_usd
  FROM attributed a
  FULL OUTER JOIN monthly_expenses e ON a.account_id = e.account_id AND a.month = e.month
  JOIN reg r ON r.account_id = coalesce(a.account_id, e.account_id)
  LEFT JOIN month_price mp ON mp.symbol = r.symbol AND mp.month = coalesce(a.month, e.month))"""

_STATEMENT_CTES = (REG, MONTH_PRICE, SALES, EXPENSES, INFLOWS, MONTHLY_AUCTIONS, MONTHLY_INFLOWS,
                   MONTHLY_EXPENSES, ATTRIBUTED, STATEMENT)

_STATEMENT_COLUMNS = """account_id, month, total_revenue_eth, auction_revenue_eth, non_auction_revenue_eth,
       total_revenue_usd, auction_revenue_usd, non_auction_revenue_usd, expenses_eth, expenses_usd,
       net_income_eth, net_income_usd"""

MONTHLY_AUCTION_REVENUE_SQL = _with(REG, SALES, MONTHLY_AUCTIONS) + (
    "SELECT account_id, month, auction_revenue_eth, n_sales FROM auctions")

MONTHLY_INFLOWS_SQL = _with(REG, INFLOWS, MONTHLY_INFLOWS) + (
    "SELECT account_id, month, inflow_eth, n_transfers FROM monthly_inflows")

MONTHLY_EXPENSES_SQL = _with(REG, EXPENSES, MONTHLY_EXPENSES) + (
    "SELECT account_id, month, expenses_eth FROM monthly_expenses")

ATTRIBUTED_REVENUE_SQL = _with(*_STATEMENT_CTES) + """
SELECT account_id, month, total_revenue_eth, auction_revenue_eth, non_auction_revenue_eth,
       total_revenue_usd, auction_revenue_usd, non_auction_revenue_usd
FROM attributed"""

MONTHLY_INCOME_STATEMENT_SQL = _with(*_STATEMENT_CTES) + f"SELECT {_STATEMENT_COLUMNS} FROM statement"

LATEST_STATEMENT_PERIODS_SQL = _with(*_STATEMENT_CTES) + """
SELECT account_id, month, CAST(recency AS INTEGER) AS recency, net_income_eth, net_income_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY month DESC) AS recency FROM statement)
WHERE recency <= 12"""

PAYLOAD_QUALITY_REPORT_SQL = _with(REG, SALES, EXPENSES) + """
, events AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, 'sale' AS kind,
         unit_id IS NOT NULL AND amount_raw IS NOT NULL AS ok FROM sales
  UNION ALL
  SELECT account_id, CAST(month AS DATE), 'expense', amount_raw IS NOT NULL FROM expenses)
SELECT account_id, month, kind, count(*) AS n_events, count(*) FILTER (WHERE NOT ok) AS n_failed,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failed_share
FROM events GROUP BY 1, 2, 3"""

RESAMPLED = """bounds AS (
  SELECT account_id, min(month) AS first_month, max(month) AS last_month FROM statement GROUP BY 1),
months AS (
  SELECT account_id, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds),
resampled AS (
  SELECT m.account_id, CAST(last_day(m.month) AS DATE) AS month,
         coalesce(s.total_revenue_usd, 0) AS total_revenue_usd,
         coalesce(s.auction_revenue_usd, 0) AS auction_revenue_usd,
         coalesce(s.expenses_usd, 0) AS expenses_usd,
         coalesce(s.net_income_usd, 0) AS net_income_usd
  FROM months m LEFT JOIN statement s ON s.account_id = m.account_id AND s.month = m.month)"""

MONTHLY_INCOME_RESAMPLED_SQL = _with(*_STATEMENT_CTES, RESAMPLED) + """
SELECT account_id, month, total_revenue_usd, auction_revenue_usd, expenses_usd, net_income_usd FROM resampled"""

# --- staking rates ----------------------------------------------------------------------------

RATE_OBS = """obs_rows AS (
  SELECT reply_id, fetched_at, unnest(result.rows) AS o FROM rate_replies WHERE result IS NOT NULL),
obs_parsed AS (
  SELECT reply_id, fetched_at, o.apr_instant AS apr_instant,
         coalesce(try_strptime(o.time, '%Y-%m-%d %H:%M:%S.%g UTC'),
                  try_strptime(o.time, '%Y-%m-%dT%H:%M:%SZ')) AS obs_time
  FROM obs_rows),
obs AS (
  SELECT obs_time, apr_instant, reply_id FROM obs_parsed WHERE obs_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY obs_time ORDER BY fetched_at DESC, reply_id DESC) = 1)"""

RATES = """rates AS (
  SELECT CAST(obs_time AS DATE) AS day, avg(apr_instant) AS apr, avg(apr_instant) / 100 AS apr_decimal,
         avg(apr_instant) / 100 / 365 AS apr_daily, count(*) AS n_obs
  FROM obs WHERE apr_instant IS NOT NULL GROUP BY 1)"""

INGEST_RATE_REPLIES_SQL = _with(RATE_OBS) + "SELECT obs_time, apr_instant, reply_id FROM obs"

DAILY_RATES_SQL = _with(RATE_OBS, RATES) + "SELECT day, apr, apr_decimal, apr_daily, n_obs FROM rates"

RATE_GAP_DAYS_SQL = _with(RATE_OBS, RATES) + """
, cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM rates),
missing AS (SELECT day FROM cal WHERE day NOT IN (SELECT day FROM rates)),
runs AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM missing)
SELECT day, CAST(count(*) OVER (PARTITION BY grp) AS INTEGER) AS gap_days FROM runs"""

# --- staking accruals -------------------------------------------------------------------------

ACCRUALS = """acc_days AS (
  SELECT s.account_id, s.day, s.assets, r.apr_daily
  FROM sheet s JOIN rates r ON r.day = s.day WHERE s.assets IS NOT NULL),
scen AS (
  SELECT a.account_id, sc.scenario_id, a.day, a.assets, a.apr_daily,
         a.assets * sc.stake_percent / 100 AS staked_usd,
         row_number() OVER (PARTITION BY a.account_id, sc.scenario_id ORDER BY a.day) AS t
  FROM acc_days a CROSS JOIN stake_scenarios sc),
comp AS (
  SELECT account_id, scenario_id, t, staked_usd AS s, staked_usd AS c FROM scen WHERE t = 1
  UNION ALL
  SELECT n.account_id, n.scenario_id, n.t, n.staked_usd, (p.c + n.staked_usd - p.s) * (1 + n.apr_daily)
  FROM comp p JOIN scen n ON n.account_id = p.account_id AND n.scenario_id = p.scenario_id AND n.t = p.t + 1),
accruals AS (
  SELECT n.account_id, n.scenario_id, n.day, n.assets, n.apr_daily, n.staked_usd,
         n.staked_usd * n.apr_daily AS simple_interest_daily,
         sum(n.staked_usd * n.apr_daily) OVER (PARTITION BY n.account_id, n.scenario_id ORDER BY n.day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS simple_interest_accumulated,
         c.c AS compound_balance,
         c.c - n.staked_usd AS total_compound_interest,
         CASE WHEN n.staked_usd = 0 THEN NULL ELSE (c.c - n.staked_usd) / n.staked_usd END AS compound_return,
         coalesce((c.c - n.staked_usd) - lag(c.c - n.staked_usd) OVER (PARTITION BY n.account_id, n.scenario_id
                                                                      ORDER BY n.day), 0) AS staking_revenue,
         n.staked_usd - coalesce(lag(n.staked_usd) OVER (PARTITION BY n.account_id, n.scenario_id ORDER BY n.day), 0)
           AS principal_flow
  FROM scen n JOIN comp c ON c.account_id = n.account_id AND c.scenario_id = n.scenario_id AND c.t = n.t)"""

MONTHLY_YIELD = """yield_sums AS (
  SELECT account_id, scenario_id, CAST(last_day(day) AS DATE) AS month,
         sum(simple_interest_daily) AS simple_interest, sum(staking_revenue) AS staking_revenue
  FROM accruals GROUP BY 1, 2, 3),
yield_months AS (
  SELECT account_id, scenario_id,
         CAST(last_day(unnest(generate_series(date_trunc('month', min(month)), date_trunc('month', max(month)),
                                               INTERVAL 1 MONTH))) AS DATE) AS month
  FROM yield_sums GROUP BY 1, 2),
monthly_yield AS (
  SELECT m.account_id, m.scenario_id, m.month, coalesce(y.simple_interest, 0) AS simple_interest,
         coalesce(y.staking_revenue, 0) AS staking_revenue
  FROM yield_months m LEFT JOIN yield_sums y
    ON y.account_id = m.account_id AND y.scenario_id = m.scenario_id AND y.month = m.month)"""

PRO_FORMA = """pro_forma AS (
  SELECT r.account_id, y.scenario_id, r.month, r.total_revenue_usd, r.auction_revenue_usd, r.expenses_usd,
         r.net_income_usd, y.simple_interest, y.staking_revenue,
         r.total_revenue_usd + y.simple_interest AS simulated_rev_simple_interest,
         r.total_revenue_usd + y.staking_revenue AS simulated_rev_compound_interest,
         r.total_revenue_usd + y.simple_interest + r.expenses_usd AS simple_interest_net_income,
         r.total_revenue_usd + y.staking_revenue + r.expenses_usd AS compound_interest_net_income
  FROM resampled r JOIN monthly_yield y ON y.account_id = r.account_id AND y.month = r.month),
uplift AS (
  SELECT account_id, scenario_id, month, net_income_usd, simple_interest_net_income, compound_interest_net_income,
         simple_interest_net_income - net_income_usd AS simple_interest_income_diff,
         compound_interest_net_income - net_income_usd AS compound_interest_income_diff,
         (simple_interest_net_income - net_income_usd)
           / abs(CASE WHEN net_income_usd = 0 THEN 1 ELSE net_income_usd END) AS simple_interest_percent_chg,
         (compound_interest_net_income - net_income_usd)
           / abs(CASE WHEN net_income_usd = 0 THEN 1 ELSE net_income_usd END) AS compound_interest_percent_chg
  FROM pro_forma),
sources AS (
  SELECT account_id, scenario_id, month, auction_revenue_usd, staking_revenue,
         total_revenue_usd - auction_revenue_usd AS other_income_usd
  FROM pro_forma),
totals AS (
  SELECT account_id, scenario_id, 'auction' AS source, sum(auction_revenue_usd) AS amount FROM sources GROUP BY 1, 2
  UNION ALL
  SELECT account_id, scenario_id, 'staking', sum(staking_revenue) FROM sources GROUP BY 1, 2
  UNION ALL
  SELECT account_id, scenario_id, 'other', sum(other_income_usd) FROM sources GROUP BY 1, 2),
shares AS (
  SELECT account_id, scenario_id, source, amount,
         CASE WHEN sum(amount) OVER (PARTITION BY account_id, scenario_id) = 0 THEN NULL
              ELSE amount / sum(amount) OVER (PARTITION BY account_id, scenario_id) END AS share
  FROM totals WHERE source IN ('auction', 'staking')),
kpis AS (
  SELECT account_id, scenario_id, count(*) AS n_days, sum(staking_revenue) AS cumulative_compound_interest,
         arg_max(simple_interest_accumulated, day) AS final_simple_interest,
         arg_max(compound_return, day) AS final_compound_return
  FROM accruals GROUP BY 1, 2)"""

_ACCRUAL_CTES = _SHEET_CTES + (RATE_OBS, RATES, ACCRUALS)
_PRO_FORMA_CTES = _ACCRUAL_CTES + (MONTH_PRICE, EXPENSES, INFLOWS, MONTHLY_AUCTIONS, MONTHLY_INFLOWS,
                                   MONTHLY_EXPENSES, ATTRIBUTED, STATEMENT, RESAMPLED, MONTHLY_YIELD, PRO_FORMA)


def _recursive(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n"


STAKED_SCENARIOS_SQL = _recursive(*_ACCRUAL_CTES) + (
    "SELECT account_id, scenario_id, day, assets, apr_daily, staked_usd FROM accruals")

SIMPLE_INTEREST_SQL = _recursive(*_ACCRUAL_CTES) + (
    "SELECT account_id, scenario_id, day, simple_interest_daily, simple_interest_accumulated FROM accruals")

PRINCIPAL_FLOWS_SQL = _recursive(*_ACCRUAL_CTES) + (
    "SELECT account_id, scenario_id, day, principal_flow FROM accruals")

COMPOUND_INTEREST_SQL = _recursive(*_ACCRUAL_CTES) + """
SELECT account_id, scenario_id, day, compound_balance, total_compound_interest, compound_return FROM accruals"""

STAKING_REVENUE_DAILY_SQL = _recursive(*_ACCRUAL_CTES) + (
    "SELECT account_id, scenario_id, day, staking_revenue FROM accruals")

STAKING_ACCRUALS_SQL = _recursive(*_ACCRUAL_CTES) + """
SELECT account_id, scenario_id, day, assets, apr_daily, staked_usd, simple_interest_daily,
       simple_interest_accumulated, compound_balance, total_compound_interest, compound_return, staking_revenue
FROM accruals"""

PRO_FORMA_ASSETS_SQL = _recursive(*_ACCRUAL_CTES) + """
SELECT account_id, scenario_id, day, assets, assets + simple_interest_daily AS simulated_assets_simple_interest,
       assets + staking_revenue AS simulated_assets_compound_interest
FROM accruals"""

STAKING_KPIS_SQL = _recursive(*_PRO_FORMA_CTES) + """
SELECT account_id, scenario_id, n_days, cumulative_compound_interest, final_simple_interest, final_compound_return
FROM kpis"""

MONTHLY_YIELD_SQL = _recursive(*_PRO_FORMA_CTES) + (
    "SELECT account_id, scenario_id, month, simple_interest, staking_revenue FROM monthly_yield")

PRO_FORMA_INCOME_SQL = _recursive(*_PRO_FORMA_CTES) + "SELECT * FROM pro_forma"

NET_INCOME_UPLIFT_SQL = _recursive(*_PRO_FORMA_CTES) + "SELECT * FROM uplift"

REVENUE_SOURCES_MONTHLY_SQL = _recursive(*_PRO_FORMA_CTES) + "SELECT * FROM sources"

STAKING_BEATS_AUCTIONS_SQL = _recursive(*_PRO_FORMA_CTES) + """
SELECT account_id, scenario_id, month, auction_revenue_usd, staking_revenue FROM sources
WHERE staking_revenue > auction_revenue_usd"""

REVENUE_TOTALS_SQL = _recursive(*_PRO_FORMA_CTES) + "SELECT account_id, scenario_id, source, amount FROM totals"

REVENUE_SHARE_SQL = _recursive(*_PRO_FORMA_CTES) + "SELECT account_id, scenario_id, source, amount, share FROM shares"

DESCRIBE_REVENUE_SQL = _recursive(*_PRO_FORMA_CTES) + """
, long AS (
  SELECT account_id, scenario_id, 'auction_revenue_usd' AS metric, auction_revenue_usd AS x FROM pro_forma
  UNION ALL
  SELECT account_id, scenario_id, 'staking_revenue', staking_revenue FROM pro_forma)
SELECT account_id, scenario_id, metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM long GROUP BY 1, 2, 3"""

AUCTION_REVENUE_HISTOGRAM_SQL = _recursive(*_PRO_FORMA_CTES) + """
, vals AS (
  SELECT account_id, scenario_id, auction_revenue_usd AS x FROM pro_forma WHERE auction_revenue_usd IS NOT NULL),
b AS (
  SELECT account_id, scenario_id,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals GROUP BY 1, 2),
grid AS (SELECT account_id, scenario_id, lo, hi, (hi - lo) / 20 AS w, unnest(range(1, 21)) AS bin FROM b),
edges AS (SELECT *, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi FROM grid)
SELECT e.account_id, e.scenario_id, CAST(e.bin AS INTEGER) AS bin, e.bin_lo, e.bin_hi, count(v.x) AS n
FROM edges e LEFT JOIN vals v ON v.account_id = e.account_id AND v.scenario_id = e.scenario_id
  AND ((e.bin = 20 AND v.x >= e.bin_lo) OR (e.bin < 20 AND v.x >= e.bin_lo AND v.x < e.bin_hi))
GROUP BY e.account_id, e.scenario_id, e.bin, e.bin_lo, e.bin_hi"""

MAX_EXCLUDED_MEAN_SQL = _recursive(*_PRO_FORMA_CTES) + """
, mx AS (SELECT account_id, scenario_id, max(compound_interest_percent_chg) AS max_value FROM uplift GROUP BY 1, 2)
SELECT m.account_id, m.scenario_id, m.max_value,
       (SELECT avg(u.compound_interest_percent_chg) FROM uplift u
        WHERE u.account_id = m.account_id AND u.scenario_id = m.scenario_id
          AND u.compound_interest_percent_chg <> m.max_value) AS mean_excluding_max
FROM mx m"""

UPLIFT_OUTLIER_REPLACED_SQL = _recursive(*_PRO_FORMA_CTES) + """
, mx AS (SELECT account_id, scenario_id, max(compound_interest_percent_chg) AS max_value FROM uplift GROUP BY 1, 2),
rest AS (
  SELECT u.account_id, u.scenario_id, avg(u.compound_interest_percent_chg) AS mean_rest
  FROM uplift u JOIN mx m USING (account_id, scenario_id)
  WHERE u.compound_interest_percent_chg <> m.max_value GROUP BY 1, 2)
SELECT u.account_id, u.scenario_id, u.month,
       CASE WHEN u.compound_interest_percent_chg >= m.max_value THEN r.mean_rest
            ELSE u.compound_interest_percent_chg END AS compound_interest_percent_chg,
       u.compound_interest_percent_chg >= m.max_value AS replaced
FROM uplift u JOIN mx m USING (account_id, scenario_id)
LEFT JOIN rest r USING (account_id, scenario_id)"""

STAKING_ANALYSIS_SQL = _recursive(*_PRO_FORMA_CTES) + """
SELECT k.account_id, k.scenario_id, k.cumulative_compound_interest, k.final_compound_return,
       (SELECT amount FROM totals t WHERE t.account_id = k.account_id AND t.scenario_id = k.scenario_id
          AND t.source = 'auction') AS auction_total,
       (SELECT amount FROM totals t WHERE t.account_id = k.account_id AND t.scenario_id = k.scenario_id
          AND t.source = 'staking') AS staking_total,
       (SELECT amount FROM totals t WHERE t.account_id = k.account_id AND t.scenario_id = k.scenario_id
          AND t.source = 'other') AS other_total,
       (SELECT share FROM shares s WHERE s.account_id = k.account_id AND s.scenario_id = k.scenario_id
          AND s.source = 'auction') AS auction_share,
       (SELECT share FROM shares s WHERE s.account_id = k.account_id AND s.scenario_id = k.scenario_id
          AND s.source = 'staking') AS staking_share
FROM kpis k"""

# --- registry and ingestion -------------------------------------------------------------------

REGISTER_TREASURIES_SQL = """
SELECT account_id, trim(name) AS name, lower(treasury_address) AS treasury_address,
       lower(auction_address) AS auction_address, lower(sale_topic) AS sale_topic,
       lower(expense_topic) AS expense_topic, symbol, start_date
FROM treasuries
WHERE regexp_full_match(treasury_address, '0x[0-9a-fA-F]{40}')
  AND (auction_address IS NULL OR regexp_full_match(auction_address, '0x[0-9a-fA-F]{40}'))
  AND regexp_full_match(sale_topic, '0x[0-9a-fA-F]{64}')
  AND regexp_full_match(expense_topic, '0x[0-9a-fA-F]{64}')"""

INGEST_EVENT_LOGS_SQL = f"""
SELECT DISTINCT ON (tx_hash, event_index)
       block_number, block_timestamp, tx_hash, event_index, contract_address, topics, data, _inserted_timestamp,
       {_utc_day('block_timestamp')} AS day,
       coalesce(regexp_full_match(data, '0x([0-9a-fA-F]{{64}})*'), false) AS payload_ok
FROM event_logs
WHERE regexp_full_match(contract_address, '0x[0-9a-f]{{40}}') AND regexp_full_match(tx_hash, '0x[0-9a-f]{{64}}')"""

INGEST_VALUE_TRACES_SQL = f"""
SELECT DISTINCT ON (tx_hash, trace_index)
       block_number, block_timestamp, tx_hash, trace_index, from_address, to_address, value, tx_status,
       trace_type, _inserted_timestamp, {_utc_day('block_timestamp')} AS day
FROM value_traces
WHERE regexp_full_match(from_address, '0x[0-9a-f]{{40}}')
  AND (to_address IS NULL OR regexp_full_match(to_address, '0x[0-9a-f]{{40}}'))"""

INGEST_COIN_BALANCES_SQL = f"""
SELECT DISTINCT ON (balance_change_id)
       balance_change_id, block_number, block_timestamp, user_address, prev_bal, current_bal,
       _inserted_timestamp, {_utc_day('block_timestamp')} AS day
FROM coin_balances
WHERE regexp_full_match(user_address, '0x[0-9a-f]{{40}}') AND current_bal >= 0"""

INGEST_HOURLY_PRICES_SQL = f"""
SELECT DISTINCT hour, symbol, token_address, price, {_utc_day('hour')} AS day
FROM hourly_prices WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0"""

# --- reconciliation ---------------------------------------------------------------------------

BALANCE_RECONCILIATION_SQL = _with(PARAMS, REG, CHANGES, CLOSING, EXPENSES) + f"""
, moving AS (
  SELECT DISTINCT tx_hash, trace_index, {_utc_day('block_timestamp')} AS day, from_address, to_address, value
  FROM value_traces WHERE tx_status = 'SUCCESS' AND trace_type IN ('CALL', 'CREATE', 'SELFDESTRUCT')),
inflow_days AS (
  SELECT account_id, day, sum(value) AS inflow_coins FROM moving JOIN reg ON to_address = treasury_address GROUP BY 1, 2),
outflow_days AS (
  SELECT account_id, day, sum(value) AS outflow_coins FROM moving JOIN reg ON from_address = treasury_address GROUP BY 1, 2),
expense_days AS (
  SELECT account_id, day, sum(CAST(amount_raw AS DOUBLE) / 1e18) AS expense_coins FROM expenses GROUP BY 1, 2),
keys AS (
  SELECT account_id, day FROM closing UNION SELECT account_id, day FROM inflow_days
  UNION SELECT account_id, day FROM outflow_days UNION SELECT account_id, day FROM expense_days),
days AS (
  SELECT k.account_id, k.day, c.closing_bal, coalesce(i.inflow_coins, 0) AS inflow_coins,
         coalesce(o.outflow_coins, 0) AS outflow_coins, coalesce(e.expense_coins, 0) AS expense_coins
  FROM keys k JOIN reg r ON r.account_id = k.account_id CROSS JOIN params p
  LEFT JOIN closing c ON c.account_id = k.account_id AND c.day = k.day
  LEFT JOIN inflow_days i ON i.account_id = k.account_id AND i.day = k.day
  LEFT JOIN outflow_days o ON o.account_id = k.account_id AND o.day = k.day
  LEFT JOIN expense_days e ON e.account_id = k.account_id AND e.day = k.day
  WHERE k.day >= r.start_date AND k.day <= p.as_of),
changes_2 AS (
  SELECT *, CASE WHEN closing_bal IS NULL THEN 0
                 ELSE closing_bal - (SELECT d2.closing_bal FROM days d2
                                     WHERE d2.account_id = d.account_id AND d2.day < d.day
                                       AND d2.closing_bal IS NOT NULL ORDER BY d2.day DESC LIMIT 1) END
           AS balance_change
  FROM days d)
SELECT account_id, day, closing_bal, balance_change, inflow_coins, outflow_coins, expense_coins,
       balance_change - inflow_coins + outflow_coins AS unexplained_coins
FROM changes_2"""

UNIT_RESALES_SQL = _with(REG, SALES) + """
, ranked AS (
  SELECT account_id, unit_id, day, CAST(amount_raw AS DOUBLE) / 1e18 AS coins,
         row_number() OVER (PARTITION BY account_id, unit_id ORDER BY block_timestamp, tx_hash, event_index) AS up,
         row_number() OVER (PARTITION BY account_id, unit_id
                            ORDER BY block_timestamp DESC, tx_hash DESC, event_index DESC) AS down,
         count(*) OVER (PARTITION BY account_id, unit_id) AS n_sales
  FROM sales WHERE unit_id IS NOT NULL)
SELECT account_id, unit_id, max(n_sales) AS n_sales, min(day) AS first_day, max(day) AS last_day,
       max(coins) FILTER (WHERE up = 1) AS first_price_coins, max(coins) FILTER (WHERE down = 1) AS last_price_coins
FROM ranked GROUP BY account_id, unit_id HAVING max(n_sales) > 1"""

# --- transfers --------------------------------------------------------------------------------

TRANSFERS = """transfers AS (
  SELECT DISTINCT r.account_id, r.symbol, v.tx_hash, v.trace_index, 'in' AS direction, v.block_timestamp,
         v.from_address AS counterparty, v.value, v.tx_status
  FROM value_traces v JOIN reg r ON v.to_address = r.treasury_address
  UNION ALL
  SELECT DISTINCT r.account_id, r.symbol, v.tx_hash, v.trace_index, 'out', v.block_timestamp,
         v.to_address, v.value, v.tx_status
  FROM value_traces v JOIN reg r ON v.from_address = r.treasury_address)"""

VALUED_TRANSFERS_SQL = _with(REG, TRANSFERS) + """
, hour_price AS (
  SELECT symbol, hour, avg(price) AS price FROM hourly_prices WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT t.account_id, tx_hash, trace_index, direction, block_timestamp, counterparty, value, tx_status,
       h.hour AS price_hour, h.price, value * h.price AS value_usd
FROM transfers t ASOF LEFT JOIN hour_price h ON t.symbol = h.symbol AND t.block_timestamp >= h.hour"""

FUNDING_SOURCES_SQL = _with(REG, TRANSFERS, MONTH_PRICE) + f"""
SELECT t.account_id, t.counterparty AS from_address, coalesce(t.counterparty = r.auction_address, false) AS is_auction,
       count(*) AS n_transfers, sum(value) AS amount_eth, sum(value * p.avg_price) AS amount_usd,
       min({_utc_day('block_timestamp')}) AS first_day, max({_utc_day('block_timestamp')}) AS last_day
FROM transfers t JOIN reg r USING (account_id)
LEFT JOIN month_price p ON p.symbol = t.symbol AND p.month = date_trunc('month', {_utc_day('block_timestamp')})
WHERE direction = 'in' GROUP BY 1, 2, 3"""

FUNDING_ORIGINS_SQL = "WITH RECURSIVE " + REG + ",\n" + TRANSFERS + """
, payments AS (
  SELECT DISTINCT from_address, to_address, block_timestamp, block_number, tx_hash, trace_index
  FROM value_traces WHERE tx_status = 'SUCCESS' AND value > 0 AND from_address <> to_address),
parents AS (
  SELECT address, from_address AS parent FROM (
    SELECT address, from_address, row_number() OVER (
      PARTITION BY address ORDER BY block_timestamp, block_number, tx_hash, trace_index) AS n
    FROM (SELECT *, from_address AS address FROM payments UNION ALL SELECT *, to_address FROM payments))
  WHERE n = 1 AND from_address <> address),
climb AS (
  SELECT DISTINCT counterparty AS funder, counterparty AS node, 0 AS steps FROM transfers WHERE direction = 'in'
  UNION ALL
  SELECT c.funder, p.parent, c.steps + 1 FROM climb c JOIN parents p ON p.address = c.node),
origins AS (
  SELECT funder, max_by(node, steps) AS origin, max(steps) AS steps FROM climb GROUP BY 1),
sums AS (
  SELECT account_id, origin, count(DISTINCT counterparty) AS n_funders, count(*) AS n_transfers, sum(value) AS amount_eth,
         max(steps) AS max_steps
  FROM transfers JOIN origins ON counterparty = funder WHERE direction = 'in' GROUP BY 1, 2)
SELECT account_id, origin, n_funders, n_transfers, amount_eth,
       amount_eth / nullif(sum(amount_eth) OVER (PARTITION BY account_id), 0) AS share, max_steps
FROM sums"""

# --- price checks -----------------------------------------------------------------------------

SUSPICIOUS_PRICES_SQL = f"""
WITH ticks AS (
  SELECT symbol, hour, token_address, price, {_utc_day('hour')} AS day,
         median(price) OVER (PARTITION BY symbol ORDER BY hour
                             RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING) AS median_price
  FROM hourly_prices WHERE price IS NOT NULL),
spreads AS (
  SELECT t.symbol, t.hour, t.token_address, median(abs(n.price - t.median_price)) AS spread
  FROM ticks t JOIN ticks n ON n.symbol = t.symbol AND n.hour BETWEEN t.hour - INTERVAL 12 HOUR AND t.hour + INTERVAL 12 HOUR
  GROUP BY 1, 2, 3),
judged AS (
  SELECT *, abs(price - median_price) > 8 * spread AS suspicious FROM ticks JOIN spreads USING (symbol, hour, token_address)),
days AS (
  SELECT symbol, day, avg(price) - avg(price) FILTER (WHERE NOT suspicious) AS day_shift FROM judged GROUP BY 1, 2)
SELECT symbol, hour, token_address, price, median_price, spread, day_shift
FROM judged JOIN days USING (symbol, day) WHERE suspicious"""

# --- buyers -----------------------------------------------------------------------------------

PURCHASES = f"""purchases AS (
  SELECT s.*, l.block_number, CAST(s.amount_raw AS DOUBLE) / 1e18 AS coins,
         CASE WHEN regexp_full_match({_word(1)}, '[0-9a-fA-F]{{64}}') THEN '0x' || lower(right({_word(1)}, 40)) END AS buyer
  FROM sales s JOIN (SELECT DISTINCT tx_hash, event_index, block_number, data FROM event_logs) l USING (tx_hash, event_index))"""

UNIT_CAP_TABLE_SQL = _with(REG, SALES, PURCHASES) + """
, latest AS (
  SELECT * FROM purchases WHERE unit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, unit_id
                             ORDER BY block_timestamp DESC, block_number DESC, event_index DESC, tx_hash DESC) = 1)
SELECT account_id, coalesce(buyer, 'unknown') AS owner, count(*) AS units,
       count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS unit_share, sum(coins) AS paid_coins
FROM latest GROUP BY 1, 2"""

BUYER_RETENTION_SQL = _with(REG, SALES, PURCHASES) + """
, bought AS (
  SELECT account_id, buyer, CAST(date_trunc('month', day) AS DATE) AS month, coins FROM purchases WHERE buyer IS NOT NULL),
cohorts AS (SELECT account_id, buyer, min(month) AS cohort_month FROM bought GROUP BY 1, 2),
sizes AS (SELECT account_id, cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1, 2)
SELECT account_id, cohort_month, month, cohort_size, count(DISTINCT buyer) AS n_buyers, sum(coins) AS amount_coins
FROM bought JOIN cohorts USING (account_id, buyer) JOIN sizes USING (account_id, cohort_month) GROUP BY 1, 2, 3, 4"""

UNREGISTERED_AUCTIONS_SQL = _with(REG) + f"""
, found AS (
  SELECT DISTINCT contract_address, tx_hash, event_index, {_utc_day('block_timestamp')} AS day, data FROM event_logs
  WHERE topics[1] IN (SELECT sale_topic FROM reg)
    AND contract_address NOT IN (SELECT auction_address FROM reg WHERE auction_address IS NOT NULL))
SELECT contract_address, count(*) AS n_sales,
       count(DISTINCT CASE WHEN regexp_full_match({_word(0)}, '[0-9a-fA-F]{{64}}') THEN lower({_word(0)}) END) AS n_units,
       sum(CAST({_decode(_word(2))} AS DOUBLE) / 1e18) AS revenue_coins, min(day) AS first_day, max(day) AS last_day
FROM found GROUP BY 1"""

# --- month-end checks -------------------------------------------------------------------------

ASSET_CHANGE_ATTRIBUTION_SQL = _with(*_SHEET_CTES) + """
, ends AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, balance AS b, avg_price AS p FROM sheet_1
  QUALIFY row_number() OVER (PARTITION BY account_id, date_trunc('month', day) ORDER BY day DESC) = 1)
SELECT n.account_id, n.month, n.b * n.p - o.b * o.p AS assets_change,
       CASE WHEN n.b IS NOT NULL THEN o.b * (n.p - o.p) END AS price_effect,
       CASE WHEN o.p IS NOT NULL THEN (n.b - o.b) * n.p END AS flow_effect
FROM ends n JOIN ends o ON o.account_id = n.account_id AND o.month = n.month - INTERVAL 1 MONTH"""

STAKE_LIQUIDITY_CHECK_SQL = _with(*_SHEET_CTES, EXPENSES, MONTHLY_EXPENSES, MONTH_PRICE) + """
, ends AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, assets FROM sheet
  QUALIFY row_number() OVER (PARTITION BY account_id, date_trunc('month', day) ORDER BY day DESC) = 1),
checked AS (
  SELECT n.account_id, scenario_id, n.month,
         coalesce(-e.expenses_eth * p.avg_price, 0) - o.assets * (1 - stake_percent / 100) AS missing
  FROM ends n JOIN ends o ON o.account_id = n.account_id AND o.month = n.month - INTERVAL 1 MONTH AND o.assets IS NOT NULL
  JOIN reg r ON r.account_id = n.account_id
  LEFT JOIN monthly_expenses e ON e.account_id = n.account_id AND e.month = n.month
  LEFT JOIN month_price p ON p.symbol = r.symbol AND p.month = n.month
  CROSS JOIN stake_scenarios)
SELECT account_id, scenario_id, count(*) AS n_months, count(*) FILTER (WHERE missing > 0) AS n_short,
       greatest(max(missing), 0) AS max_shortfall_usd,
       first(month ORDER BY missing DESC, month) FILTER (WHERE missing > 0) AS max_shortfall_month
FROM checked GROUP BY 1, 2"""

INCOME_RESTATEMENTS_SQL = _with(*_STATEMENT_CTES) + f"""
, loads AS (
  SELECT DISTINCT 'in' AS kind, tx_hash, trace_index AS idx, {_utc_day('_inserted_timestamp')} AS loaded FROM value_traces
  UNION ALL
  SELECT DISTINCT 'out', tx_hash, event_index, {_utc_day('_inserted_timestamp')} FROM event_logs),
rows AS (
  SELECT account_id, month, 'in' AS kind, tx_hash, trace_index AS idx, value AS revenue, 0 AS cost FROM inflows
  UNION ALL
  SELECT account_id, month, 'out', tx_hash, event_index, 0, -coalesce(CAST(amount_raw AS DOUBLE) / 1e18, 0) FROM expenses),
late AS (
  SELECT account_id, CAST(month AS DATE) AS month, count(*) AS n, sum(revenue) AS revenue, sum(cost) AS cost
  FROM rows JOIN loads USING (kind, tx_hash, idx) WHERE loaded >= month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT s.account_id, s.month, s.net_income_eth, coalesce(n, 0) AS n_late, coalesce(revenue, 0) AS late_revenue_eth,
       coalesce(cost, 0) AS late_expenses_eth, coalesce((revenue + cost) * p.avg_price, 0) AS late_net_income_usd
FROM statement s JOIN reg r ON r.account_id = s.account_id
LEFT JOIN late l ON l.account_id = s.account_id AND l.month = s.month
LEFT JOIN month_price p ON p.symbol = r.symbol AND p.month = s.month"""

# --- silent treasuries ------------------------------------------------------------------------

SILENCE_ALERTS_SQL = _with(REG) + """
, moments AS (
  SELECT DISTINCT account_id, block_timestamp AS silent_since
  FROM event_logs JOIN reg ON contract_address IN (treasury_address, auction_address)),
followed AS (
  SELECT *, silent_since + INTERVAL 720 HOUR AS alert_at,
         lead(silent_since) OVER (PARTITION BY account_id ORDER BY silent_since) AS resumed_at FROM moments)
SELECT account_id, silent_since, alert_at, resumed_at FROM followed
WHERE alert_at < coalesce(resumed_at, (SELECT max(block_timestamp) FROM event_logs))"""

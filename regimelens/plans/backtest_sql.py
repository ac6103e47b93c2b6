"""Reference SQL (DuckDB dialect) for the backtest of the ``sp500`` universe.

The as-of matching uses DuckDB's native ``ASOF JOIN``, a different method from
the library's sort-based matching, so agreement is a real check.
"""

from regimelens.plans.macro_sql import _ALIGNED_CTES
from regimelens.plans.prices_sql import _STORED_CTES
from regimelens.plans.screening_sql import LIST_SCREEN_CTES, SCREEN_CTES

_BACKTEST_CTES = f"""{_ALIGNED_CTES}, {_STORED_CTES}, {SCREEN_CTES},
u AS (SELECT symbol FROM stocks WHERE coalesce(market_index, 'sp500') = 'sp500'),
up AS (SELECT * FROM stored WHERE symbol IN (SELECT symbol FROM u)),
cal AS (SELECT DISTINCT date FROM up),
obs AS (SELECT date, regime FROM regimes WHERE date >= DATE '2015-01-01'),
entries AS (SELECT o.date, o.regime, c.date AS entry_date FROM obs o ASOF JOIN cal c ON o.date >= c.date),
targets AS (SELECT *, entry_date + 366 AS target_date FROM entries),
exits AS (SELECT t.*, c.date AS exit_date FROM targets t ASOF LEFT JOIN cal c ON t.target_date >= c.date),
horizons AS (
  SELECT date, regime, entry_date, target_date, exit_date FROM exits
  WHERE exit_date > entry_date AND exit_date <= (SELECT max(date) FROM cal) - 7
),
pairs AS (SELECT DISTINCT entry_date, exit_date FROM horizons),
rets AS (
  SELECT p.entry_date, p.exit_date, a.symbol, a.close AS entry_close, b.close AS exit_close,
         CASE WHEN a.close = 0 THEN NULL ELSE (b.close - a.close) / a.close END AS ret
  FROM pairs p JOIN up a ON a.date = p.entry_date JOIN up b ON b.symbol = a.symbol AND b.date = p.exit_date
),
coh AS (SELECT symbol, code FROM labelled WHERE market_index = 'sp500' AND code IS NOT NULL),
cr AS (
  SELECT r.entry_date, r.exit_date, c.code, avg(r.ret) AS mean_ret, count(r.ret) AS priced
  FROM rets r JOIN coh c ON c.symbol = r.symbol WHERE r.ret IS NOT NULL GROUP BY ALL
),
has AS (SELECT bool_or(code = 'Q1') AS h1, bool_or(code = 'Q2') AS h2, bool_or(code = 'Q3') AS h3, bool_or(code = 'Q4') AS h4 FROM coh),
obsr AS (
  SELECT h.date, h.regime, h.entry_date, h.exit_date,
         (SELECT mean_ret FROM cr WHERE cr.entry_date = h.entry_date AND cr.exit_date = h.exit_date AND code = 'Q1') AS q1,
         (SELECT mean_ret FROM cr WHERE cr.entry_date = h.entry_date AND cr.exit_date = h.exit_date AND code = 'Q2') AS q2,
         (SELECT mean_ret FROM cr WHERE cr.entry_date = h.entry_date AND cr.exit_date = h.exit_date AND code = 'Q3') AS q3,
         (SELECT mean_ret FROM cr WHERE cr.entry_date = h.entry_date AND cr.exit_date = h.exit_date AND code = 'Q4') AS q4
  FROM horizons h
),
kept AS (
  SELECT o.* FROM obsr o, has
  WHERE (coalesce(h1, false) OR coalesce(h2, false) OR coalesce(h3, false) OR coalesce(h4, false))
    AND (NOT coalesce(h1, false) OR q1 IS NOT NULL) AND (NOT coalesce(h2, false) OR q2 IS NOT NULL)
    AND (NOT coalesce(h3, false) OR q3 IS NOT NULL) AND (NOT coalesce(h4, false) OR q4 IS NOT NULL)
)"""

# Entry date of each macro observation from 2015.
ASOF_ENTRY_DATES_SQL = f"WITH {_BACKTEST_CTES} SELECT date, regime, entry_date FROM entries"

# Complete 12-month horizons.
HOLDING_HORIZONS_SQL = f"WITH {_BACKTEST_CTES} SELECT date, regime, entry_date, target_date, exit_date FROM horizons"

# Each universe symbol's return per distinct horizon.
FORWARD_RETURNS_SQL = f"WITH {_BACKTEST_CTES} SELECT entry_date, exit_date, symbol, entry_close, exit_close, ret FROM rets"

# Cohort mean returns per horizon.
COHORT_RETURNS_SQL = f"""WITH {_BACKTEST_CTES}
SELECT entry_date, exit_date,
       CASE code WHEN 'Q1' THEN 'Q1: Aggressive' WHEN 'Q2' THEN 'Q2: Moderate' WHEN 'Q3' THEN 'Q3: Value' ELSE 'Q4: Defensive' END AS cohort,
       mean_ret, priced FROM cr"""

# Kept observations with their four cohort returns.
OBSERVATION_RETURNS_SQL = f"WITH {_BACKTEST_CTES} SELECT date, regime, entry_date, exit_date, q1, q2, q3, q4 FROM kept"

# Regime x cohort summary in percent.
BACKTEST_RUN_SQL = f"""WITH {_BACKTEST_CTES}
SELECT regime, count(*) AS observations, avg(q1) * 100 AS q1_aggressive, avg(q2) * 100 AS q2_moderate,
       avg(q3) * 100 AS q3_value, avg(q4) * 100 AS q4_defensive
FROM kept GROUP BY regime"""


def _grouped_backtest(universe: str, cohorts: str, months: str, extra_ctes: str) -> str:
    """Backtest CTEs per group ``g``: ``universe`` yields (g, symbol), ``cohorts`` (g, symbol, code),
    ``months`` (m); the final CTE ``summary`` has (g, m, regime, observations, q1..q4)."""
    return f"""{_ALIGNED_CTES}, {_STORED_CTES}, {extra_ctes},
u AS ({universe}),
coh AS ({cohorts}),
months AS ({months}),
up AS (SELECT u.g, s.symbol, s.date, s.close FROM stored s JOIN u ON u.symbol = s.symbol),
cal AS (SELECT DISTINCT g, date FROM up),
lastd AS (SELECT g, max(date) AS last FROM cal GROUP BY g),
obs AS (
  SELECT gg.g, r.date, r.regime FROM regimes r, (SELECT DISTINCT g FROM u) gg WHERE r.date >= DATE '2015-01-01'
),
entries AS (SELECT o.g, o.date, o.regime, c.date AS entry_date FROM obs o ASOF JOIN cal c ON o.g = c.g AND o.date >= c.date),
targets AS (
  SELECT e.*, mm.m, e.entry_date + CAST(floor(mm.m * 30.5) AS INTEGER) AS target_date FROM entries e, months mm
),
exits AS (SELECT t.*, c.date AS exit_date FROM targets t ASOF LEFT JOIN cal c ON t.g = c.g AND t.target_date >= c.date),
horizons AS (
  SELECT x.* FROM exits x JOIN lastd l ON l.g = x.g WHERE x.exit_date > x.entry_date AND x.exit_date <= l.last - 7
),
pairs AS (SELECT DISTINCT g, entry_date, exit_date FROM horizons),
rets AS (
  SELECT p.g, p.entry_date, p.exit_date, a.symbol,
         CASE WHEN a.close = 0 THEN NULL ELSE (b.close - a.close) / a.close END AS ret
  FROM pairs p JOIN up a ON a.g = p.g AND a.date = p.entry_date
  JOIN up b ON b.g = p.g AND b.symbol = a.symbol AND b.date = p.exit_date
),
cr AS (
  SELECT r.g, r.entry_date, r.exit_date, c.code, avg(r.ret) AS mean_ret
  FROM rets r JOIN coh c ON c.g = r.g AND c.symbol = r.symbol WHERE r.ret IS NOT NULL GROUP BY ALL
),
has AS (
  SELECT g, bool_or(code = 'Q1') AS h1, bool_or(code = 'Q2') AS h2, bool_or(code = 'Q3') AS h3, bool_or(code = 'Q4') AS h4
  FROM coh GROUP BY g
),
obsr AS (
  SELECT h.g, h.m, h.date, h.regime,
         max(cr.mean_ret) FILTER (WHERE cr.code = 'Q1') AS q1, max(cr.mean_ret) FILTER (WHERE cr.code = 'Q2') AS q2,
         max(cr.mean_ret) FILTER (WHERE cr.code = 'Q3') AS q3, max(cr.mean_ret) FILTER (WHERE cr.code = 'Q4') AS q4
  FROM horizons h LEFT JOIN cr ON cr.g = h.g AND cr.entry_date = h.entry_date AND cr.exit_date = h.exit_date
  GROUP BY h.g, h.m, h.date, h.regime
),
kept AS (
  SELECT o.* FROM obsr o JOIN has USING (g)
  WHERE (h1 OR h2 OR h3 OR h4)
    AND (NOT h1 OR q1 IS NOT NULL) AND (NOT h2 OR q2 IS NOT NULL)
    AND (NOT h3 OR q3 IS NOT NULL) AND (NOT h4 OR q4 IS NOT NULL)
),
summary AS (
  SELECT g, m, regime, count(*) AS observations, avg(q1) * 100 AS q1_aggressive, avg(q2) * 100 AS q2_moderate,
         avg(q3) * 100 AS q3_value, avg(q4) * 100 AS q4_defensive
  FROM kept GROUP BY g, m, regime
)"""


# The regime x cohort summary of every index universe, each against its own medians and calendar.
BACKTEST_BY_INDEX_SQL = f"""WITH {_grouped_backtest(
    "SELECT coalesce(market_index, 'sp500') AS g, symbol FROM stocks",
    "SELECT market_index AS g, symbol, code FROM labelled WHERE code IS NOT NULL",
    "SELECT 12 AS m",
    SCREEN_CTES,
)}
SELECT g AS market_index, regime, observations, q1_aggressive, q2_moderate, q3_value, q4_defensive FROM summary"""

# The sp500 summary for every holding period from 1 to 24 months.
BACKTEST_HOLDING_GRID_SQL = f"""WITH {_grouped_backtest(
    "SELECT 'sp500' AS g, symbol FROM stocks WHERE coalesce(market_index, 'sp500') = 'sp500'",
    "SELECT 'sp500' AS g, symbol, code FROM labelled WHERE market_index = 'sp500' AND code IS NOT NULL",
    "SELECT CAST(range AS INTEGER) AS m FROM range(1, 25)",
    SCREEN_CTES,
)}
SELECT m AS months, regime, observations, q1_aggressive, q2_moderate, q3_value, q4_defensive FROM summary"""

# The first watchlist backtested as a custom universe.
WATCHLIST_BACKTEST_SQL = f"""WITH {_grouped_backtest(
    "SELECT list_id AS g, symbol FROM lm WHERE list_id = (SELECT min(list_id) FROM watchlists)",
    "SELECT list_id AS g, symbol, code FROM lscreen WHERE code IS NOT NULL AND list_id = (SELECT min(list_id) FROM watchlists)",
    "SELECT 12 AS m",
    LIST_SCREEN_CTES,
)}
SELECT regime, observations, q1_aggressive, q2_moderate, q3_value, q4_defensive FROM summary"""

# Every index backtested with the profiles known on each entry date.
POINT_IN_TIME_BACKTEST_SQL = f"""WITH {_grouped_backtest(
    "SELECT DISTINCT coalesce(market_index, 'sp500') AS g, symbol FROM stocks",
    "SELECT market_index AS g, symbol, code FROM labelled WHERE false",
    "SELECT 12 AS m",
    SCREEN_CTES,
)},
asked AS (SELECT d.g, d.entry_date, u.symbol FROM (SELECT DISTINCT g, entry_date FROM horizons) d JOIN u ON u.g = d.g),
known AS (
  SELECT a.g, a.entry_date, a.symbol, CASE WHEN isnan(s.forward_pe) THEN NULL ELSE s.forward_pe END AS pe,
         CASE WHEN isnan(s.debt_to_ebitda) THEN NULL ELSE s.debt_to_ebitda END AS debt
  FROM asked a ASOF JOIN stock_metrics s ON s.symbol = a.symbol AND a.entry_date >= s.date
),
split AS (
  SELECT g, entry_date, coalesce(median(pe) FILTER (WHERE pe > 0), 15.0) AS pe_median, coalesce(median(debt), 2.0) AS debt_median
  FROM known GROUP BY g, entry_date
),
members AS (
  SELECT k.g, k.entry_date, k.symbol, CASE WHEN pe > pe_median THEN CASE WHEN debt > debt_median THEN 2 ELSE 1 END
                                           WHEN debt > debt_median THEN 3 ELSE 4 END AS q
  FROM known k JOIN split s ON s.g = k.g AND s.entry_date = k.entry_date WHERE pe IS NOT NULL AND debt IS NOT NULL
),
means AS (
  SELECT m.g, m.entry_date, m.q, avg(r.ret) AS mean_ret
  FROM members m LEFT JOIN rets r ON r.g = m.g AND r.entry_date = m.entry_date AND r.symbol = m.symbol GROUP BY ALL
),
dated AS (
  SELECT g, entry_date, max(mean_ret) FILTER (WHERE q = 1) AS r1, max(mean_ret) FILTER (WHERE q = 2) AS r2,
         max(mean_ret) FILTER (WHERE q = 3) AS r3, max(mean_ret) FILTER (WHERE q = 4) AS r4
  FROM means GROUP BY g, entry_date HAVING count(*) = count(mean_ret)
)
SELECT h.g AS market_index, h.regime, count(*) AS observations, avg(r1) * 100 AS q1_aggressive, avg(r2) * 100 AS q2_moderate,
       avg(r3) * 100 AS q3_value, avg(r4) * 100 AS q4_defensive
FROM horizons h JOIN dated d ON d.g = h.g AND d.entry_date = h.entry_date GROUP BY h.g, h.regime"""

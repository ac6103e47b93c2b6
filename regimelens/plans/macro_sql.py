"""Reference SQL (DuckDB dialect) for the macro regime queries.

Each constant states, in plain SQL over the raw tables registered as views
under their own names, what the matching job in :mod:`regimelens.plans.macro`
returns.  The tests run both and compare.
"""

# Typed observations: trimmed text that reads as a finite decimal number, else NULL.
SERIES_PARSE_SQL = r"""
SELECT vintage_id, series_code, obs_date,
       CASE WHEN regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             AND isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM macro_series
"""

_ALIGNED_CTES = rf"""
parsed AS ({SERIES_PARSE_SQL}),
newest AS (
  SELECT p.* FROM parsed p
  WHERE p.vintage_id = (SELECT max(q.vintage_id) FROM parsed q WHERE q.series_code = p.series_code)
),
daily AS (
  SELECT obs_date AS date,
         max(value) FILTER (WHERE series_code = 'balance_sheet') AS bal,
         max(value) FILTER (WHERE series_code = 'policy_rate') AS rt,
         bool_or(series_code = 'balance_sheet') AS in_bal,
         bool_or(series_code = 'policy_rate') AS in_rate
  FROM newest WHERE series_code IN ('balance_sheet', 'policy_rate')
  GROUP BY obs_date
),
filled AS (
  SELECT date, in_bal, in_rate,
         last_value(bal IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance,
         last_value(rt IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate
  FROM daily
),
aligned AS (
  SELECT date, balance, rate,
         CASE WHEN in_bal AND in_rate THEN 'both' WHEN in_bal THEN 'balance' ELSE 'rate' END AS source
  FROM filled WHERE balance IS NOT NULL AND rate IS NOT NULL
),
trended AS (
  SELECT *, lag(balance, 13) OVER (ORDER BY date) AS lagged FROM aligned
),
rate_thr AS (
  SELECT coalesce(median(rate) FILTER (WHERE date >= DATE '2000-01-01'), 2.5) AS threshold,
         count(rate) FILTER (WHERE date >= DATE '2000-01-01') AS rows
  FROM aligned
),
regimes AS (
  SELECT date, balance AS walcl, rate AS fedfunds,
         CASE WHEN lagged IS NULL OR balance > lagged
              THEN CASE WHEN rate >= threshold THEN 'Q2: High Rate / QE (Selective)' ELSE 'Q1: Low Rate / QE (Aggressive)' END
              ELSE CASE WHEN rate >= threshold THEN 'Q4: High Rate / QT (Defensive)' ELSE 'Q3: Low Rate / QT (Selective)' END
         END AS regime
  FROM trended, rate_thr
)
"""

# Forward-filled calendar of the newest downloads, complete rows only.
MACRO_ALIGN_SQL = f"WITH {_ALIGNED_CTES} SELECT date, balance, rate, source FROM aligned"

# QE/QT against the balance 13 aligned rows earlier.
BALANCE_TREND_SQL = f"""WITH {_ALIGNED_CTES}
SELECT date, balance, lagged,
       CASE WHEN lagged IS NULL OR balance > lagged THEN 'QE' ELSE 'QT' END AS trend
FROM trended"""

# Median filled rate since 2000 (2.5 without rows).
RATE_THRESHOLD_SQL = f"WITH {_ALIGNED_CTES} SELECT threshold, rows FROM rate_thr"

# The regime table of the newest downloads.
MACRO_REGIMES_SQL = f"WITH {_ALIGNED_CTES} SELECT date, walcl, fedfunds, regime FROM regimes"

# Regimes from 2015 with the balance sheet in trillions.
MACRO_HISTORY_SQL = f"""WITH {_ALIGNED_CTES}
SELECT date, fedfunds, walcl / 1000000.0 AS walcl_trillions, regime, split_part(regime, ':', 1) AS regime_code
FROM regimes WHERE date >= DATE '2015-01-01'"""

# Newest regime row with its recommendation.
CURRENT_REGIME_SQL = f"""WITH {_ALIGNED_CTES}
SELECT date, fedfunds, walcl / 1000000.0 AS walcl_trillions, regime,
       CASE WHEN regime LIKE '%Q1%' THEN 'Q1 Profile (Aggressive)'
            WHEN regime LIKE '%Q2%' THEN 'Q2 Profile (Moderate)'
            WHEN regime LIKE '%Q3%' THEN 'Q3 Profile (Value)'
            ELSE 'Q4 Profile (Defensive)' END AS target_profile,
       CASE WHEN regime LIKE '%Q1%' THEN 'Aggressive (Maximize growth exposure)'
            WHEN regime LIKE '%Q2%' THEN 'Selective (Moderate Growth / Moderate Leverage)'
            WHEN regime LIKE '%Q3%' THEN 'Selective (High Growth / High Leverage)'
            ELSE 'Defensive (Capital Preservation / Value)' END AS stance
FROM regimes ORDER BY date DESC LIMIT 1"""

# Runs of one regime numbered in date order.
REGIME_SPANS_SQL = f"""WITH {_ALIGNED_CTES},
flagged AS (
  SELECT date, regime,
         CASE WHEN lag(regime) OVER (ORDER BY date) IS NOT DISTINCT FROM regime THEN 0 ELSE 1 END AS starts
  FROM regimes
),
numbered AS (SELECT *, sum(starts) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM flagged)
SELECT CAST(run_id AS BIGINT) AS run_id, regime, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM numbered GROUP BY run_id, regime"""

# Size and dates of each raw download.
MACRO_TABLE_STATUS_SQL = f"""WITH parsed AS ({SERIES_PARSE_SQL})
SELECT m.vintage_id, m.series_code, count(*) AS rows, count(DISTINCT m.obs_date) AS dates,
       (SELECT count(*) FROM parsed p WHERE p.vintage_id = m.vintage_id AND p.series_code = m.series_code AND p.value IS NULL) AS missing,
       min(m.obs_date) AS first_date, max(m.obs_date) AS last_date, max(m.downloaded_at) AS downloaded_at
FROM macro_series m GROUP BY m.vintage_id, m.series_code"""

# The regime table of every download computed from that download's rows alone.
_PER_VINTAGE_CTES = rf"""
parsed AS ({SERIES_PARSE_SQL}),
vdaily AS (
  SELECT vintage_id, obs_date AS date,
         max(value) FILTER (WHERE series_code = 'balance_sheet') AS bal,
         max(value) FILTER (WHERE series_code = 'policy_rate') AS rt
  FROM parsed WHERE series_code IN ('balance_sheet', 'policy_rate')
  GROUP BY vintage_id, obs_date
),
vfilled AS (
  SELECT vintage_id, date,
         last_value(bal IGNORE NULLS) OVER (PARTITION BY vintage_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance,
         last_value(rt IGNORE NULLS) OVER (PARTITION BY vintage_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate
  FROM vdaily
),
valigned AS (SELECT * FROM vfilled WHERE balance IS NOT NULL AND rate IS NOT NULL),
vtrended AS (SELECT *, lag(balance, 13) OVER (PARTITION BY vintage_id ORDER BY date) AS lagged FROM valigned),
vthr AS (
  SELECT vintage_id, coalesce(median(rate) FILTER (WHERE date >= DATE '2000-01-01'), 2.5) AS threshold
  FROM valigned GROUP BY vintage_id
),
vregimes AS (
  SELECT t.vintage_id, t.date, t.balance AS walcl, t.rate AS fedfunds,
         CASE WHEN t.lagged IS NULL OR t.balance > t.lagged
              THEN CASE WHEN t.rate >= h.threshold THEN 'Q2: High Rate / QE (Selective)' ELSE 'Q1: Low Rate / QE (Aggressive)' END
              ELSE CASE WHEN t.rate >= h.threshold THEN 'Q4: High Rate / QT (Defensive)' ELSE 'Q3: Low Rate / QT (Selective)' END
         END AS regime
  FROM vtrended t JOIN vthr h USING (vintage_id)
)
"""

# Dates whose regime changed between consecutive downloads present in the table.
REGIME_REVISIONS_SQL = f"""WITH {_PER_VINTAGE_CTES},
vs AS (SELECT DISTINCT vintage_id FROM macro_series),
pairs AS (SELECT vintage_id, lag(vintage_id) OVER (ORDER BY vintage_id) AS prev FROM vs)
SELECT n.vintage_id, n.date, o.regime AS old_regime, n.regime AS new_regime,
       o.walcl AS old_walcl, n.walcl AS new_walcl, o.fedfunds AS old_fedfunds, n.fedfunds AS new_fedfunds
FROM vregimes n JOIN pairs p ON p.vintage_id = n.vintage_id
JOIN vregimes o ON o.vintage_id = p.prev AND o.date = n.date
WHERE o.regime <> n.regime"""

# Every download applied in order, replacing rows by date: per date the newest download's row.
MACRO_REGIMES_REPLAY_SQL = f"""WITH {_PER_VINTAGE_CTES}
SELECT date, arg_max(walcl, vintage_id) AS walcl, arg_max(fedfunds, vintage_id) AS fedfunds,
       arg_max(regime, vintage_id) AS regime
FROM vregimes GROUP BY date"""

"""Reference SQL (DuckDB dialect) for the screening queries, universe ``sp500``."""

# Newest snapshot of the whole metrics table joined to the security dimension, NaN as NULL.
_SNAPSHOT_CTE = """
snap AS (
  SELECT m.symbol, m.date, s.name, s.sector, s.industry, coalesce(s.market_index, 'sp500') AS market_index,
         CASE WHEN isnan(m.revenue_growth) THEN NULL ELSE m.revenue_growth END AS revenue_growth,
         CASE WHEN isnan(m.earnings_growth) THEN NULL ELSE m.earnings_growth END AS earnings_growth,
         CASE WHEN isnan(m.forward_pe) THEN NULL ELSE m.forward_pe END AS forward_pe,
         CASE WHEN isnan(m.debt_to_ebitda) THEN NULL ELSE m.debt_to_ebitda END AS debt_to_ebitda,
         CASE WHEN isnan(m.market_cap) THEN NULL ELSE m.market_cap END AS market_cap
  FROM stock_metrics m JOIN stocks s ON s.symbol = m.symbol
  WHERE m.date = (SELECT max(date) FROM stock_metrics)
)"""

_THRESHOLDS_CTE = """
thr AS (
  SELECT market_index,
         coalesce(median(forward_pe) FILTER (WHERE forward_pe > 0), 15.0) AS pe_median,
         coalesce(median(debt_to_ebitda), 2.0) AS debt_median,
         count(forward_pe) FILTER (WHERE forward_pe > 0) AS pe_count,
         count(debt_to_ebitda) AS debt_count
  FROM snap GROUP BY market_index
)"""

_SCREEN_CTE = """
screened AS (
  SELECT s.*,
         CASE WHEN s.forward_pe IS NULL OR s.debt_to_ebitda IS NULL THEN NULL
              WHEN s.forward_pe > t.pe_median THEN CASE WHEN s.debt_to_ebitda > t.debt_median THEN 'Q2' ELSE 'Q1' END
              ELSE CASE WHEN s.debt_to_ebitda > t.debt_median THEN 'Q3' ELSE 'Q4' END END AS code
  FROM snap s JOIN thr t ON t.market_index = s.market_index
),
labelled AS (
  SELECT *, CASE code WHEN 'Q1' THEN 'Q1 Profile (Aggressive)' WHEN 'Q2' THEN 'Q2 Profile (Moderate)'
                      WHEN 'Q3' THEN 'Q3 Profile (Value)' WHEN 'Q4' THEN 'Q4 Profile (Defensive)'
                      ELSE 'Unclassified' END AS profile
  FROM screened
)"""

SCREEN_CTES = f"{_SNAPSHOT_CTE},{_THRESHOLDS_CTE},{_SCREEN_CTE}"

# Newest snapshot joined to metadata.
LATEST_SNAPSHOT_SQL = f"""WITH {_SNAPSHOT_CTE}
SELECT symbol, date, name, sector, industry, market_index, revenue_growth, earnings_growth, forward_pe, debt_to_ebitda, market_cap FROM snap"""

# Per-index medians, with defaults for indexes without snapshot rows.
SCREEN_THRESHOLDS_SQL = f"""WITH {_SNAPSHOT_CTE},{_THRESHOLDS_CTE}
SELECT i.market_index, coalesce(t.pe_median, 15.0) AS pe_median, coalesce(t.debt_median, 2.0) AS debt_median,
       coalesce(t.pe_count, 0) AS pe_count, coalesce(t.debt_count, 0) AS debt_count
FROM (SELECT DISTINCT coalesce(market_index, 'sp500') AS market_index FROM stocks) i
LEFT JOIN thr t ON t.market_index = i.market_index"""

# The sp500 screen.
SCREENER_RUN_SQL = f"""WITH {SCREEN_CTES}
SELECT symbol, name, sector, industry, revenue_growth, earnings_growth, forward_pe, debt_to_ebitda, market_cap, profile
FROM labelled WHERE market_index = 'sp500'"""

# Every index screened against its own medians.
SCREEN_BY_INDEX_SQL = f"""WITH {SCREEN_CTES}
SELECT market_index, symbol, forward_pe, debt_to_ebitda, revenue_growth, earnings_growth, market_cap, profile FROM labelled"""

# Five leaders per profile of the sp500 screen.
TOP_CANDIDATES_SQL = f"""WITH {SCREEN_CTES},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY profile
      ORDER BY CASE WHEN code IN ('Q1', 'Q3') THEN revenue_growth END DESC NULLS LAST,
               CASE WHEN code = 'Q2' THEN earnings_growth END DESC NULLS LAST,
               CASE WHEN code = 'Q4' THEN forward_pe END ASC NULLS LAST,
               symbol) AS rank
  FROM labelled
  WHERE market_index = 'sp500' AND code IS NOT NULL AND (code <> 'Q4' OR forward_pe > 0)
)
SELECT profile, CAST(rank AS INTEGER) AS rank, symbol, name, sector, market_cap, forward_pe, debt_to_ebitda, revenue_growth, earnings_growth
FROM ranked WHERE rank <= 5"""

# Sector x profile counts of the sp500 screen.
SECTOR_PROFILE_MATRIX_SQL = f"""WITH {SCREEN_CTES}
SELECT sector,
       count(*) FILTER (WHERE code = 'Q1') AS q1, count(*) FILTER (WHERE code = 'Q2') AS q2,
       count(*) FILTER (WHERE code = 'Q3') AS q3, count(*) FILTER (WHERE code = 'Q4') AS q4,
       count(*) FILTER (WHERE code IS NULL) AS unclassified
FROM labelled WHERE market_index = 'sp500' AND sector IS NOT NULL GROUP BY sector"""

# The four cohorts of the sp500 screen.
PROFILE_COHORTS_SQL = f"""WITH {SCREEN_CTES},
labels(code, cohort) AS (VALUES ('Q1', 'Q1: Aggressive'), ('Q2', 'Q2: Moderate'), ('Q3', 'Q3: Value'), ('Q4', 'Q4: Defensive'))
SELECT l.cohort, count(s.symbol) AS members,
       coalesce(list_sort(list(s.symbol) FILTER (WHERE s.symbol IS NOT NULL)), []::VARCHAR[]) AS symbols
FROM labels l LEFT JOIN labelled s ON s.code = l.code AND s.market_index = 'sp500'
GROUP BY l.cohort"""

# Security rows in the current schema.
STOCKS_CONFORM_SQL = """
SELECT symbol, name, sector, industry, coalesce(market_index, 'sp500') AS market_index FROM stocks"""

# Fundamentals without a security row.
METRICS_ORPHANS_SQL = """
SELECT m.symbol, count(*) AS rows, max(m.date) AS last_date
FROM stock_metrics m WHERE NOT EXISTS (SELECT 1 FROM stocks s WHERE s.symbol = m.symbol)
GROUP BY m.symbol"""

# Per snapshot date: stored, complete and classifiable rows.
METRICS_TABLE_STATUS_SQL = """
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE NOT (revenue_growth IS NULL OR isnan(revenue_growth) OR earnings_growth IS NULL OR isnan(earnings_growth)
                         OR forward_pe IS NULL OR isnan(forward_pe) OR debt_to_ebitda IS NULL OR isnan(debt_to_ebitda)
                         OR market_cap IS NULL OR isnan(market_cap))) AS complete,
       count(*) FILTER (WHERE NOT (forward_pe IS NULL OR isnan(forward_pe) OR debt_to_ebitda IS NULL OR isnan(debt_to_ebitda))) AS classifiable,
       date = (SELECT max(date) FROM stock_metrics) AS is_latest
FROM stock_metrics GROUP BY date"""

# Cleaned tickers of typed watchlists, in typed order.
TICKER_LIST_PARSE_SQL = r"""
WITH pieces AS (
  SELECT list_id, upper(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS ticker, i
  FROM (SELECT list_id, unnest(string_split(tickers, ',')) AS p, generate_subscripts(string_split(tickers, ','), 1) AS i FROM watchlists)
)
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY i) AS INTEGER) AS position, ticker
FROM pieces WHERE ticker <> ''"""


# The sp500 screen as screen_limited reports it with no limit.
SCREEN_LIMITED_SQL = f"""WITH {SCREEN_CTES}
SELECT symbol, forward_pe, debt_to_ebitda, profile FROM labelled WHERE market_index = 'sp500'"""

# The sp500 screen as written to CSV and read back.
SCREEN_EXPORT_SQL = f"""WITH {SCREEN_CTES}
SELECT 'sp500' AS universe, symbol, name, sector, industry, revenue_growth, earnings_growth, forward_pe,
       debt_to_ebitda, market_cap, profile
FROM labelled WHERE market_index = 'sp500'"""

# Each watchlist's distinct cleaned tickers.
_LIST_MEMBERS_CTE = f"""
lm AS (SELECT DISTINCT list_id, ticker AS symbol FROM ({TICKER_LIST_PARSE_SQL}))"""

# Newest snapshot rows of each list's tickers, no join to stocks, NaN as NULL.
LIST_SCREEN_CTES = f"""{_LIST_MEMBERS_CTE},
lsnap AS (
  SELECT lm.list_id, m.symbol,
         CASE WHEN isnan(m.forward_pe) THEN NULL ELSE m.forward_pe END AS forward_pe,
         CASE WHEN isnan(m.debt_to_ebitda) THEN NULL ELSE m.debt_to_ebitda END AS debt_to_ebitda
  FROM stock_metrics m JOIN lm ON lm.symbol = m.symbol
  WHERE m.date = (SELECT max(date) FROM stock_metrics)
),
lthr AS (
  SELECT list_id, coalesce(median(forward_pe) FILTER (WHERE forward_pe > 0), 15.0) AS pe_median,
         coalesce(median(debt_to_ebitda), 2.0) AS debt_median
  FROM lsnap GROUP BY list_id
),
lscreen AS (
  SELECT s.*,
         CASE WHEN s.forward_pe IS NULL OR s.debt_to_ebitda IS NULL THEN NULL
              WHEN s.forward_pe > t.pe_median THEN CASE WHEN s.debt_to_ebitda > t.debt_median THEN 'Q2' ELSE 'Q1' END
              ELSE CASE WHEN s.debt_to_ebitda > t.debt_median THEN 'Q3' ELSE 'Q4' END END AS code
  FROM lsnap s JOIN lthr t USING (list_id)
)"""

# Each watchlist screened as its own universe.
WATCHLIST_SCREENS_SQL = f"""WITH {LIST_SCREEN_CTES}
SELECT list_id, symbol, forward_pe, debt_to_ebitda,
       CASE code WHEN 'Q1' THEN 'Q1 Profile (Aggressive)' WHEN 'Q2' THEN 'Q2 Profile (Moderate)'
                 WHEN 'Q3' THEN 'Q3 Profile (Value)' WHEN 'Q4' THEN 'Q4 Profile (Defensive)'
                 ELSE 'Unclassified' END AS profile
FROM lscreen"""

# Typed tickers added as custom securities; stored rows unchanged.
CUSTOM_UNIVERSE_LOAD_SQL = f"""WITH {_LIST_MEMBERS_CTE}
SELECT symbol, name, sector, industry, market_index FROM stocks
UNION ALL
SELECT DISTINCT symbol, 'Custom Stock ' || symbol, 'Custom', 'Custom', 'custom' FROM lm
WHERE symbol NOT IN (SELECT symbol FROM stocks)"""

# sp500 symbols without a fundamentals row on the newest stored date.
PENDING_METRICS_SQL = """
SELECT DISTINCT symbol FROM stocks
WHERE coalesce(market_index, 'sp500') = 'sp500'
  AND symbol NOT IN (SELECT symbol FROM stock_metrics WHERE date = (SELECT max(date) FROM stock_metrics))"""

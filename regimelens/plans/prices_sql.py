"""Reference SQL (DuckDB dialect) for the price history queries."""

# Stored history: each symbol's bars from the last non-empty batch that requested it.
_STORED_CTES = """
nonempty AS (SELECT DISTINCT batch_id FROM price_bars),
req AS (
  SELECT DISTINCT b.batch_id, b.requested_at, unnest(b.symbols) AS symbol
  FROM price_batches b WHERE b.batch_id IN (SELECT batch_id FROM nonempty)
),
winner AS (
  SELECT symbol, batch_id FROM (
    SELECT symbol, batch_id, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, batch_id DESC) AS r FROM req
  ) WHERE r = 1
),
stored AS (
  SELECT p.symbol, p.bar_date AS date, max(p.close) AS close
  FROM price_bars p JOIN winner w ON w.symbol = p.symbol AND w.batch_id = p.batch_id
  WHERE p.bar_date >= DATE '2015-01-01' AND p.close IS NOT NULL AND NOT isnan(p.close)
  GROUP BY p.symbol, p.bar_date
)"""

PRICES_REFRESH_SQL = f"WITH {_STORED_CTES} SELECT symbol, date, close FROM stored"

# Size and freshness of the stored history.
PRICE_TABLE_STATUS_SQL = f"""WITH {_STORED_CTES}
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE close = 0) AS zero_closes FROM stored"""

# Shared calendar of the sp500 universe.
PRICE_CALENDAR_SQL = f"""WITH {_STORED_CTES},
u AS (SELECT symbol FROM stocks WHERE coalesce(market_index, 'sp500') = 'sp500'),
cal AS (SELECT date, count(*) AS symbols FROM stored WHERE symbol IN (SELECT symbol FROM u) GROUP BY date)
SELECT date, symbols, date = (SELECT max(date) FROM cal) AS is_last FROM cal"""

# sp500 symbols without any stored price.
PENDING_PRICES_SQL = f"""WITH {_STORED_CTES}
SELECT DISTINCT symbol FROM stocks
WHERE coalesce(market_index, 'sp500') = 'sp500' AND symbol NOT IN (SELECT symbol FROM stored)"""

# What each batch asked for and returned.
BATCH_OUTCOMES_SQL = """
WITH req AS (SELECT DISTINCT batch_id, unnest(symbols) AS symbol FROM price_batches),
got AS (SELECT batch_id, symbol, count(*) AS n FROM price_bars GROUP BY batch_id, symbol),
rows AS (SELECT batch_id, sum(n) AS rows FROM got GROUP BY batch_id),
st AS (
  SELECT r.batch_id, count(*) AS requested, count(g.n) AS returned,
         list_sort(list(r.symbol) FILTER (WHERE g.n IS NULL)) AS missing
  FROM req r LEFT JOIN got g ON g.batch_id = r.batch_id AND g.symbol = r.symbol GROUP BY r.batch_id
)
SELECT b.batch_id, b.universe, coalesce(st.requested, 0) AS requested, coalesce(st.returned, 0) AS returned,
       CAST(coalesce(rows.rows, 0) AS BIGINT) AS rows, coalesce(st.missing, []::VARCHAR[]) AS missing,
       coalesce(rows.rows, 0) > 0 AS applied
FROM price_batches b LEFT JOIN st ON st.batch_id = b.batch_id LEFT JOIN rows ON rows.batch_id = b.batch_id"""

# Closes of one symbol and week that differ between batches.
PRICE_REVISIONS_SQL = """
SELECT symbol, bar_date, count(DISTINCT batch_id) AS batches, min(close) AS min_close, max(close) AS max_close,
       CASE WHEN min(close) > 0 THEN (max(close) - min(close)) / min(close) END AS spread
FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY symbol, bar_date HAVING count(DISTINCT batch_id) >= 2"""

# Raw bars an import leaves out.
PRICE_BAR_REJECTS_SQL = """
WITH req AS (SELECT DISTINCT batch_id, unnest(symbols) AS symbol FROM price_batches)
SELECT p.batch_id, p.symbol, p.bar_date, CASE WHEN isnan(p.close) THEN NULL ELSE p.close END AS close,
       CASE WHEN r.symbol IS NULL THEN 'not_requested'
            WHEN p.bar_date < DATE '2015-01-01' THEN 'before_start'
            ELSE 'missing_close' END AS reason
FROM price_bars p LEFT JOIN req r ON r.batch_id = p.batch_id AND r.symbol = p.symbol
WHERE r.symbol IS NULL OR p.bar_date < DATE '2015-01-01' OR p.close IS NULL OR isnan(p.close)"""

# Clean rows of the newest batch.
PRICE_IMPORT_SQL = """
WITH b AS (SELECT * FROM price_batches ORDER BY requested_at DESC, batch_id DESC LIMIT 1),
req AS (SELECT DISTINCT batch_id, unnest(symbols) AS symbol FROM b)
SELECT p.symbol, p.bar_date AS date, max(p.close) AS close
FROM price_bars p JOIN req r ON r.batch_id = p.batch_id AND r.symbol = p.symbol
WHERE p.bar_date >= DATE '2015-01-01' AND p.close IS NOT NULL AND NOT isnan(p.close)
GROUP BY p.symbol, p.bar_date"""

# Each close with the symbol's latest fundamentals at or before its date.
VALUED_CLOSES_SQL = f"""WITH {_STORED_CTES}
SELECT s.symbol, s.date, s.close, m.date AS snapshot_date,
       CASE WHEN NOT isnan(m.forward_pe) THEN m.forward_pe END AS forward_pe,
       CASE WHEN NOT isnan(m.debt_to_ebitda) THEN m.debt_to_ebitda END AS debt_to_ebitda, s.date - m.date AS days_old
FROM stored s ASOF JOIN stock_metrics m ON s.symbol = m.symbol AND s.date >= m.date"""

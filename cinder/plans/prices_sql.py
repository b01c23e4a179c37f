"""Reference SQL (DuckDB dialect) stating what the price jobs return."""


def _clean(table: str, name: str) -> str:
    return f"""
{name}_typed AS (
  SELECT upper(trim(ticker)) AS ticker,
         CASE WHEN regexp_matches(trade_date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
              THEN try_strptime(trade_date, '%m/%d/%Y')::DATE END AS trade_date,
         open, high, low, close,
         CASE WHEN regexp_matches(volume, '^([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)$')
              THEN TRY_CAST(replace(volume, ',', '') AS BIGINT) END AS volume
  FROM {table}
),
{name}_valid AS (
  SELECT * FROM {name}_typed
  WHERE trade_date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
),
{name} AS (
  SELECT ticker, trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY open DESC, high DESC, low DESC, close DESC, volume DESC NULLS LAST) AS rn
    FROM {name}_valid
  ) WHERE rn = 1
)"""


CLEAN = "WITH " + _clean("price_history", "history") + "," + _clean("price_recent", "recent")

SERIES = CLEAN + """,
last_day AS (SELECT ticker, max(trade_date) AS last_date FROM history GROUP BY ticker),
later AS (
  SELECT r.* FROM recent r JOIN last_day l USING (ticker) WHERE r.trade_date > l.last_date
),
series AS (
  SELECT ticker, trade_date, segment, open,
         row_number() OVER (PARTITION BY ticker ORDER BY CASE segment WHEN 'history' THEN 0 ELSE 1 END, trade_date) - 1
           AS position
  FROM (SELECT ticker, trade_date, open, 'history' AS segment FROM history
        UNION ALL SELECT ticker, trade_date, open, 'recent' AS segment FROM later)
),
ranges AS (SELECT ticker, min(open) AS lo, max(open) AS hi FROM series WHERE segment = 'history' GROUP BY ticker),
scaled AS (
  SELECT s.*, lo, hi, (open - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS scaled
  FROM series s JOIN ranges USING (ticker)
)"""

PRICE_INGEST = CLEAN + "\nSELECT * FROM history"

PRICE_ROW_INDEX = CLEAN + """
SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS position, open
FROM history
"""

PRICE_CONCAT = SERIES + "\nSELECT ticker, trade_date, segment, position, open FROM series"

TAIL = """,
tail AS (
  SELECT * EXCLUDE (r, top) FROM (
    SELECT *, sum(CASE WHEN segment = 'recent' THEN 1 ELSE 0 END) OVER (PARTITION BY ticker) AS r,
           max(position) OVER (PARTITION BY ticker) AS top
    FROM scaled
  ) WHERE r >= 1 AND position > top - r - 60
)"""

PRICE_TAIL = SERIES + TAIL + "\nSELECT ticker, trade_date, segment, position, open FROM tail"

PRICE_MINMAX_SCALE = SERIES + """
SELECT ticker, trade_date, segment, open, scaled,
       scaled * CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END + lo AS restored
FROM scaled
"""

PRICE_LOOKBACK_WINDOWS = CLEAN + """,
hist AS (
  SELECT ticker, trade_date, open, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS position
  FROM history
),
ranges AS (SELECT ticker, min(open) AS lo, max(open) AS hi FROM history GROUP BY ticker),
scaled AS (
  SELECT h.*, (open - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS scaled
  FROM hist h JOIN ranges USING (ticker)
),
win AS (
  SELECT ticker, trade_date, scaled,
         list(scaled) OVER (PARTITION BY ticker ORDER BY position ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS w
  FROM scaled
)
SELECT ticker, trade_date, w AS window, scaled AS target FROM win WHERE len(w) = 60
"""

PRICE_HOLDOUT_WINDOWS = SERIES + """,
win AS (
  SELECT ticker, trade_date, segment, scaled,
         list(scaled) OVER (PARTITION BY ticker ORDER BY position ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS w
  FROM scaled
)
SELECT ticker, trade_date, w AS window, scaled AS target FROM win WHERE segment = 'recent' AND len(w) = 60
"""

PRICE_WINDOW_MEAN_BASELINE = SERIES + """,
fc AS (
  SELECT ticker, segment, open,
         avg(open) OVER (PARTITION BY ticker ORDER BY position ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS forecast,
         count(open) OVER (PARTITION BY ticker ORDER BY position ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS n
  FROM series
)
SELECT ticker, count(*) AS forecasts, sqrt(avg((open - forecast) * (open - forecast))) AS rmse, avg(open) AS mean_open
FROM fc WHERE segment = 'recent' AND n = 60 GROUP BY ticker
"""

PRICE_NAIVE_ALIGNMENT = SERIES + """,
paired AS (
  SELECT ticker, trade_date, segment, open AS actual,
         lag(open) OVER (PARTITION BY ticker ORDER BY position) AS predicted
  FROM series
)
SELECT ticker, trade_date, actual, predicted, (actual - predicted) * (actual - predicted) AS squared_error
FROM paired WHERE segment = 'recent'
"""

PRICE_TICKER_PROFILE = SERIES + """,
raw AS (
  SELECT t.ticker, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT coalesce(t.trade_date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0, false))
           AS invalid
  FROM history_typed t GROUP BY t.ticker
),
days AS (SELECT ticker, count(*) AS days, min(trade_date) AS first_date, max(trade_date) AS last_date
         FROM history GROUP BY ticker),
rec AS (SELECT ticker, count(*) AS recent_days FROM series WHERE segment = 'recent' GROUP BY ticker),
corr AS (SELECT r.ticker, count(*) AS corrections FROM recent r JOIN days d USING (ticker)
         WHERE r.trade_date <= d.last_date GROUP BY r.ticker)
SELECT raw.ticker, raw_rows, invalid, coalesce(days, 0) AS days, raw_rows - invalid - coalesce(days, 0) AS repeats,
       first_date, last_date, coalesce(recent_days, 0) AS recent_days, coalesce(corrections, 0) AS corrections
FROM raw LEFT JOIN days USING (ticker) LEFT JOIN rec USING (ticker) LEFT JOIN corr USING (ticker)
"""

PRICE_UPSERT = CLEAN + """
SELECT * FROM recent
UNION ALL
SELECT h.* FROM history h ANTI JOIN recent r USING (ticker, trade_date)
"""

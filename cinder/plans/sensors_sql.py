"""Reference SQL (DuckDB dialect) stating what the sensor jobs return."""

CLEAN = """
WITH lengths AS (
  SELECT recording_id, len(channels) AS len, count(*) AS n
  FROM sensor_readings WHERE channels IS NOT NULL GROUP BY ALL
),
dims AS (
  SELECT recording_id, len AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY n DESC, len ASC) AS rn FROM lengths
  ) WHERE rn = 1
),
checked AS (
  SELECT r.*, d.d,
         CASE WHEN r.channels IS NULL THEN 'missing'
              WHEN len(r.channels) <> d.d THEN 'length'
              WHEN NOT coalesce(list_bool_and(list_transform(r.channels, lambda x: x IS NOT NULL AND isfinite(x))), true)
                THEN 'value' END AS reason
  FROM sensor_readings r LEFT JOIN dims d USING (recording_id)
),
clean AS (
  SELECT recording_id, seq, reading_id, t, recorded_at, ingested_at, channels FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_id, seq ORDER BY reading_id) AS rn
    FROM checked WHERE reason IS NULL
  ) WHERE rn = 1
)"""

MEANS = """,
cells AS (SELECT recording_id, unnest(channels) AS x, unnest(generate_series(1, len(channels))) AS i FROM clean),
sums AS (SELECT recording_id, i, sum(x) AS total FROM cells GROUP BY ALL),
counts AS (SELECT recording_id, count(*) AS samples FROM clean GROUP BY ALL),
means AS (
  SELECT recording_id, samples, list(total / samples ORDER BY i) AS mean, list(total ORDER BY i) AS total
  FROM sums JOIN counts USING (recording_id) GROUP BY ALL
),
centred AS (
  SELECT c.recording_id, c.seq, c.t,
         list_transform(generate_series(1, len(c.channels)), lambda i: c.channels[i] - m.mean[i]) AS centred
  FROM clean c JOIN means m USING (recording_id)
)"""

POSITIONS = """,
placed AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY seq) - 1 AS position,
         count(*) OVER (PARTITION BY recording_id) AS n
  FROM clean
)"""

SENSOR_INGEST = CLEAN + "\nSELECT * FROM clean"

SENSOR_RECORDING_PROFILE = CLEAN + """,
per_rec AS (
  SELECT recording_id, count(*) AS rows, count(*) - count(DISTINCT reading_id) AS repeats,
         count(DISTINCT reading_id) FILTER (WHERE reason IS NOT NULL) AS invalid,
         max(d) AS channels, min(seq) AS first_seq, max(seq) AS last_seq,
         count(DISTINCT reading_id) FILTER (WHERE ingested_at > recorded_at + INTERVAL 1 HOUR) AS late,
         min(recorded_at) AS first_at, max(recorded_at) AS last_at
  FROM checked GROUP BY recording_id
),
samples AS (SELECT recording_id, count(*) AS samples FROM clean GROUP BY ALL)
SELECT recording_id, rows, repeats, coalesce(samples, 0) AS samples, invalid, channels::INTEGER AS channels,
       first_seq, last_seq, late, first_at, last_at
FROM per_rec LEFT JOIN samples USING (recording_id)
"""

SENSOR_CHANNEL_MEANS = CLEAN + MEANS + "\nSELECT recording_id, samples, mean, total FROM means"

SENSOR_CENTER = CLEAN + MEANS + "\nSELECT recording_id, seq, centred FROM centred"

SENSOR_CHANNEL_COLUMNS = CLEAN + """
SELECT recording_id, seq, channels[1] AS ch0, channels[2] AS ch1, channels[3] AS ch2,
       list_filter([channels[1], channels[2], channels[3]], lambda x: x IS NOT NULL) AS packed
FROM clean
"""

SENSOR_LINEAR_MAP = CLEAN + """
SELECT recording_id, seq,
       CASE len(channels)
         WHEN 3 THEN [1.0 * channels[1] + 1.5 * channels[2] + 0.5 * channels[3],
                      2.5 * channels[1] + 1.0 * channels[2] + 2.0 * channels[3],
                      1.0 * channels[1] + 0.5 * channels[2] + 4.0 * channels[3]]
         WHEN 2 THEN [1.0 * channels[1] + 1.0 * channels[2], 0.0 * channels[1] + 2.0 * channels[2]]
       END AS mixed
FROM clean WHERE len(channels) IN (2, 3)
"""

SENSOR_OUTER_PRODUCT = CLEAN + """
SELECT recording_id, seq,
       flatten(list_transform(channels, lambda a: list_transform(channels, lambda b: a * b))) AS outer
FROM clean
"""

SENSOR_GAUSSIAN_CONTRAST = CLEAN + MEANS + """
SELECT recording_id, seq,
       list_transform(centred, lambda y: y * exp(-(y * y) / 2)) AS g,
       list_transform(centred, lambda y: (1 - y * y) * exp(-(y * y) / 2)) AS g_prime
FROM centred
"""

SENSOR_PERIODIC_FEATURES = CLEAN + """
SELECT recording_id, seq, t, sin(3 * t) AS sine, sign(cos(6 * t))::DOUBLE AS square,
       (((2 * t) % (2 * pi())) + 2 * pi()) % (2 * pi()) / pi() - 1 AS sawtooth
FROM clean
"""

SENSOR_ADD_NOISE = CLEAN + """
SELECT recording_id, seq,
       list_transform(channels, lambda x, i:
         x + 0.2 * sqrt(-2 * ln((('0x' || substr(md5('0:' || recording_id || ':' || seq || ':' || (i - 1) || ':u1'), 1, 8))::BIGINT + 0.5) / 4294967296.0))
               * cos(2 * pi() * (('0x' || substr(md5('0:' || recording_id || ':' || seq || ':' || (i - 1) || ':u2'), 1, 8))::BIGINT + 0.5) / 4294967296.0)
       ) AS noisy
FROM clean
"""

SENSOR_TIME_AXIS = CLEAN + POSITIONS + """
SELECT recording_id, seq, position, CASE WHEN n <= 1 THEN 0.0 ELSE position * 10.0 / (n - 1) END AS axis
FROM placed
"""

SENSOR_CROSS_CORRELATION = CLEAN + """,
placed AS (
  SELECT recording_id, channels[1] AS x, channels[2] AS y,
         row_number() OVER (PARTITION BY recording_id ORDER BY seq) - 1 AS position
  FROM clean WHERE len(channels) >= 2
),
lags AS (SELECT range::INTEGER AS lag FROM range(-3, 4))
SELECT a.recording_id, lags.lag, count(*) AS pairs, sum(b.x * a.y) AS value
FROM placed a, lags JOIN placed b ON b.recording_id = a.recording_id AND b.position = a.position + lags.lag
GROUP BY ALL
"""

SENSOR_SPIKE_REPAIR = CLEAN + """,
cells AS (SELECT recording_id, seq, unnest(channels) AS x, unnest(generate_series(1, len(channels))) AS i FROM clean),
quartiles AS (
  SELECT recording_id, i, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY ALL
),
flags AS (
  SELECT recording_id, seq, bool_or(x < q1 - 3 * (q3 - q1) OR x > q3 + 3 * (q3 - q1)) AS spike
  FROM cells JOIN quartiles USING (recording_id, i) GROUP BY ALL
),
good AS (SELECT recording_id, seq, channels, spike, CASE WHEN NOT spike THEN seq END AS good FROM clean JOIN flags USING (recording_id, seq)),
around AS (
  SELECT *, max(good) OVER (PARTITION BY recording_id ORDER BY seq) AS a,
         min(good) OVER (PARTITION BY recording_id ORDER BY seq DESC) AS b
  FROM good
)
SELECT o.recording_id, o.seq, o.spike,
       CASE WHEN NOT o.spike THEN o.channels
            WHEN a.seq IS NULL THEN b.channels
            WHEN b.seq IS NULL THEN a.channels
            ELSE list_transform(generate_series(1, len(o.channels)), lambda i:
              a.channels[i] + (o.seq - a.seq) / (b.seq - a.seq) * (b.channels[i] - a.channels[i])) END AS repaired
FROM around o
LEFT JOIN clean a ON a.recording_id = o.recording_id AND a.seq = o.a
LEFT JOIN clean b ON b.recording_id = o.recording_id AND b.seq = o.b"""

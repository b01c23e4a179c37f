"""Reference SQL (DuckDB dialect) stating what the churn jobs return.

Each constant reads the raw tables, registered as views under their own names,
and is used by the tests to check the Spark jobs row for row.
"""

from cinder.plans.churn import COLUMNS

CLEAN_CUSTOMERS = """
WITH norm AS (
  SELECT row_no, customer_id, trim(surname) AS surname, credit_score,
         upper(substr(trim(country), 1, 1)) || lower(substr(trim(country), 2)) AS country,
         CASE WHEN lower(trim(gender)) IN ('f', 'female') THEN 'Female'
              WHEN lower(trim(gender)) IN ('m', 'male') THEN 'Male' END AS gender,
         age, tenure, balance, products, has_card, is_active, salary, exited
  FROM bank_customers
),
valid AS (
  SELECT * FROM norm
  WHERE customer_id IS NOT NULL AND credit_score IS NOT NULL AND country IS NOT NULL
    AND gender IS NOT NULL AND age BETWEEN 18 AND 100 AND tenure IS NOT NULL
    AND balance >= 0 AND products IS NOT NULL AND has_card IN (0, 1)
    AND is_active IN (0, 1) AND salary IS NOT NULL AND exited IN (0, 1)
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) AS rn FROM valid
  ) WHERE rn = 1
)
"""

SPLIT_CTE = """,
hashed AS (
  SELECT *, ('0x' || substr(md5('42:' || customer_id::VARCHAR), 1, 8))::BIGINT AS h FROM clean
),
split AS (
  SELECT * EXCLUDE (rn, n), rn <= ceil(0.2 * n) AS is_test FROM (
    SELECT *, row_number() OVER (ORDER BY h, customer_id) AS rn, count(*) OVER () AS n FROM hashed
  )
)
"""

CODES_CTE = """,
coded AS (
  SELECT *, (SELECT count(DISTINCT country) FROM clean) AS n_countries,
         dense_rank() OVER (ORDER BY country) - 1 AS country_code,
         dense_rank() OVER (ORDER BY gender) - 1 AS gender_code
  FROM split
)
"""

CHURN_INGEST = CLEAN_CUSTOMERS + f"SELECT {', '.join(COLUMNS)} FROM clean"

CHURN_PREVIEW = f"SELECT {', '.join(COLUMNS)} FROM bank_customers ORDER BY row_no LIMIT 5"

_TYPES = {
    "row_no": "bigint", "customer_id": "bigint", "surname": "string", "credit_score": "int",
    "country": "string", "gender": "string", "age": "int", "tenure": "int", "balance": "double",
    "products": "int", "has_card": "int", "is_active": "int", "salary": "double", "exited": "int",
}
CHURN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{_TYPES[c]}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM bank_customers"
    for i, c in enumerate(COLUMNS)
)

CHURN_LABEL_CODES = CLEAN_CUSTOMERS + """
SELECT customer_id, country, dense_rank() OVER (ORDER BY country) - 1 AS country_code,
       gender, dense_rank() OVER (ORDER BY gender) - 1 AS gender_code
FROM clean
"""

CHURN_ONE_HOT = CLEAN_CUSTOMERS + """,
coded AS (
  SELECT customer_id, dense_rank() OVER (ORDER BY country) - 1 AS country_code,
         (SELECT count(DISTINCT country) FROM clean) AS c
  FROM clean
)
SELECT customer_id, country_code,
       list_transform(range(1, c), lambda j: CASE WHEN country_code = j THEN 1.0 ELSE 0.0 END::DOUBLE) AS country_onehot
FROM coded
"""

CHURN_SPLIT = CLEAN_CUSTOMERS + SPLIT_CTE + "SELECT customer_id, is_test FROM split"

CHURN_SPLIT_APPROX = CLEAN_CUSTOMERS + """
SELECT customer_id,
       ((('0x' || substr(md5('42:' || customer_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) < 0.2 AS is_test
FROM clean
"""

FOLDS_CTE = """,
ordered AS (
  SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS pos, count(*) OVER () AS n FROM clean
),
folded AS (
  SELECT *, CASE WHEN pos < (n % {k}) * (n // {k} + 1) THEN pos // (n // {k} + 1)
                 ELSE (n % {k}) + (pos - (n % {k}) * (n // {k} + 1)) // (n // {k}) END AS fold
  FROM ordered
)
"""

CHURN_FOLDS = CLEAN_CUSTOMERS + FOLDS_CTE.format(k=5) + "SELECT customer_id, fold::INTEGER AS fold FROM folded"

_NUMERIC = ["credit_score", "age", "tenure", "balance", "products", "has_card", "is_active", "salary"]
CHURN_STANDARD_SCALE = CLEAN_CUSTOMERS + SPLIT_CTE + """,
stats AS (
  SELECT """ + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}::DOUBLE), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop({c}::DOUBLE) END AS s_{c}"
    for c in _NUMERIC
) + """
  FROM split WHERE NOT is_test
)
SELECT customer_id, is_test, """ + ", ".join(f"({c}::DOUBLE - m_{c}) / s_{c} AS {c}" for c in _NUMERIC) + """
FROM split, stats
"""

CHURN_FEATURE_MATRIX = CLEAN_CUSTOMERS + SPLIT_CTE + CODES_CTE + """,
raw AS (
  SELECT customer_id, is_test, exited AS label,
         list_transform(range(1, n_countries), lambda j: CASE WHEN country_code = j THEN 1.0 ELSE 0.0 END::DOUBLE)
         || [credit_score::DOUBLE, gender_code::DOUBLE, age::DOUBLE, tenure::DOUBLE, balance::DOUBLE,
             products::DOUBLE, has_card::DOUBLE, is_active::DOUBLE, salary::DOUBLE] AS v
  FROM coded
),
cells AS (
  SELECT customer_id, is_test, label, unnest(v) AS x, unnest(generate_series(1, len(v))) AS i FROM raw
),
stats AS (
  SELECT i, avg(x) AS m, CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS s
  FROM cells WHERE NOT is_test GROUP BY i
)
SELECT customer_id, list((x - m) / s ORDER BY i) AS features, label, is_test
FROM cells JOIN stats USING (i)
GROUP BY customer_id, label, is_test
"""

CHURN_BATCHES = CLEAN_CUSTOMERS + SPLIT_CTE + """,
epochs AS (SELECT range::INTEGER AS epoch FROM range(1, 21)),
keyed AS (
  SELECT epoch, customer_id,
         ('0x' || substr(md5('42:' || epoch::VARCHAR || ':' || customer_id::VARCHAR), 1, 8))::BIGINT AS h
  FROM split, epochs WHERE NOT is_test
)
SELECT epoch, customer_id,
       ((row_number() OVER (PARTITION BY epoch ORDER BY h, customer_id) - 1) // 10)::INTEGER AS batch
FROM keyed
"""

CHURN_RULE_THRESHOLD = CLEAN_CUSTOMERS + """
SELECT customer_id, (age::DOUBLE - 18::DOUBLE) / 82::DOUBLE AS probability,
       CASE WHEN (age::DOUBLE - 18::DOUBLE) / 82::DOUBLE >= 0.5 THEN 1 ELSE 0 END AS predicted
FROM clean
"""

CHURN_RULE_CONFUSION = CLEAN_CUSTOMERS + """,
scored AS (SELECT exited AS actual, CASE WHEN is_active = 0 THEN 1 ELSE 0 END AS predicted FROM clean),
levels AS (SELECT actual AS v FROM scored UNION SELECT predicted FROM scored),
grid AS (SELECT a.v AS actual, p.v AS predicted FROM levels a, levels p),
counts AS (SELECT actual, predicted, count(*) AS rows FROM scored GROUP BY ALL)
SELECT g.actual, g.predicted, coalesce(c.rows, 0) AS rows
FROM grid g LEFT JOIN counts c USING (actual, predicted)
"""

CHURN_RULE_METRICS = CLEAN_CUSTOMERS + """,
scored AS (
  SELECT exited::DOUBLE AS y, (age::DOUBLE - 18::DOUBLE) / 82::DOUBLE AS p FROM clean
)
SELECT count(*) AS rows,
       avg(CASE WHEN (CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS log_loss,
       avg((y - p) * (y - p)) AS mse
FROM scored
"""

CHURN_RULE_FOLD_SCORES = CLEAN_CUSTOMERS + FOLDS_CTE.format(k=5) + """,
per_fold AS (
  SELECT fold::INTEGER AS fold, count(*) AS rows,
         avg(CASE WHEN (CASE WHEN is_active = 0 THEN 1 ELSE 0 END) = exited THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM folded GROUP BY fold
)
SELECT fold, rows, accuracy, avg(accuracy) OVER () AS mean_accuracy, stddev_pop(accuracy) OVER () AS std_accuracy
FROM per_fold
"""

CHURN_THRESHOLD_GRID_SEARCH = CLEAN_CUSTOMERS + FOLDS_CTE.format(k=3) + """,
candidates AS (
  SELECT * FROM (VALUES (0, 0.3), (1, 0.4), (2, 0.5), (3, 0.6), (4, 0.7)) t(candidate_id, threshold)
),
per_fold AS (
  SELECT candidate_id, threshold, fold,
         avg(CASE WHEN (CASE WHEN (age::DOUBLE - 18::DOUBLE) / 82::DOUBLE >= threshold THEN 1 ELSE 0 END) = exited
                  THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM folded, candidates GROUP BY ALL
),
summary AS (
  SELECT candidate_id, threshold::DOUBLE AS threshold, avg(accuracy) AS mean_accuracy,
         stddev_pop(accuracy) AS std_accuracy
  FROM per_fold GROUP BY ALL
)
SELECT candidate_id::INTEGER AS candidate_id, threshold, mean_accuracy, std_accuracy,
       row_number() OVER (ORDER BY mean_accuracy DESC, candidate_id) = 1 AS is_best
FROM summary
"""

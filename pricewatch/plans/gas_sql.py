"""Reference SQL (DuckDB dialect) stating what the bottled-gas jobs return."""

from pricewatch.plans.goods_sql import ORDER_LINES_CTE

FLAT_GAS_CTE = r"""
flat_gas AS (
  SELECT feed_row_id, CAST(offer_index AS INTEGER) AS offer_index, company_id, company_name, brand,
         o.tipo_gas AS gas_type, o.tamano AS size, o.medida AS unit, o.precio AS price,
         o.id_comuna AS commune_id, o.nombre_comuna AS commune, o.id_region AS region_id,
         o.nombre_region AS region, CAST(fetched_at AS DATE) - 1 AS valid_date
  FROM (SELECT g.*, unnest(g.offers) AS o, generate_subscripts(g.offers, 1) - 1 AS offer_index
        FROM gas_feed g)
),
gas_quotes AS (
  SELECT feed_row_id, offer_index, upper(trim(brand)) AS brand,
         CAST(size AS VARCHAR) || ' ' || upper(trim(unit)) AS model,
         strip_accents(replace(trim(region), 'Ã¡', 'á')) AS region, commune_id, price, valid_date,
         CAST(date_trunc('week', valid_date) AS DATE) AS week
  FROM flat_gas WHERE lower(trim(gas_type)) <> 'catalitico' AND size <> 2
),
gas_bench AS (
  SELECT brand, model, region, week, avg(price) AS mean_price, count(DISTINCT commune_id) AS n_sources
  FROM gas_quotes GROUP BY ALL
)"""

GAS_TAIL_CTE = r"""
cat AS (
  SELECT product_id, type_id, name AS brand, model, trim(measure) AS region FROM gas_catalogue
  WHERE measure IS NOT NULL AND trim(measure) <> ''
),
gas AS (
  SELECT l.item_id, l.order_id, l.order_date, CAST(date_trunc('week', l.order_date) AS DATE) AS week,
         l.product_id, c.brand, c.model, c.region, l.quantity, l.unit_net,
         l.unit_net * 1.19 AS unit_price, b.mean_price AS benchmark,
         1 - l.unit_net * 1.19 / b.mean_price AS saving_rate,
         (b.mean_price - l.unit_net * 1.19) * l.quantity AS saving_amount
  FROM eligible l
  JOIN cat c ON c.product_id = l.product_id AND c.type_id = 1
  LEFT JOIN gas_bench b ON b.brand = c.brand AND b.model = c.model
       AND lower(strip_accents(b.region)) = lower(strip_accents(c.region))
       AND b.week = CAST(date_trunc('week', l.order_date) AS DATE)
  WHERE l.agreement_id = 5810
)"""


LEDGER_CTE = FLAT_GAS_CTE + "," + ORDER_LINES_CTE + "," + GAS_TAIL_CTE


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body


FLATTEN_GAS_FEED_SQL = _with(FLAT_GAS_CTE, "SELECT * FROM flat_gas")

NORMALIZE_GAS_QUOTES_SQL = _with(FLAT_GAS_CTE, "SELECT * FROM gas_quotes")

GAS_WEEKLY_BENCHMARK_SQL = _with(FLAT_GAS_CTE, "SELECT * FROM gas_bench")

GAS_LINE_ATTRIBUTES_SQL = _with(ORDER_LINES_CTE, """,
cat AS (
  SELECT product_id, type_id, name AS brand, model, trim(measure) AS region FROM gas_catalogue
  WHERE measure IS NOT NULL AND trim(measure) <> ''
)
SELECT l.item_id, l.product_id,
       CASE WHEN c.type_id = 1 THEN 'cylinder' WHEN c.type_id = 2 THEN 'bulk'
            WHEN c.type_id IS NOT NULL THEN 'other' END AS kind,
       c.brand, c.model, c.region
FROM eligible l LEFT JOIN cat c ON c.product_id = l.product_id
WHERE l.agreement_id = 5810""")

GAS_MONTHLY_SAVINGS_SQL = _with(LEDGER_CTE, "SELECT * FROM gas")

GAS_LINE_SAVINGS_SQL = _with(LEDGER_CTE, "SELECT item_id, saving_rate, saving_amount FROM gas")

GAS_SAVINGS_BY_SIZE_SQL = _with(LEDGER_CTE, """
SELECT region, model, sum(saving_rate * unit_net * quantity) / NULLIF(sum(unit_net * quantity), 0) AS rate,
       sum(saving_amount) AS saving, sum(unit_net * quantity) AS spend, avg(unit_price) AS mean_paid,
       avg(benchmark) AS mean_market, count(*) AS lines
FROM gas WHERE benchmark IS NOT NULL GROUP BY ALL""")

GAS_PRICE_BOX_STATS_SQL = _with(FLAT_GAS_CTE, """,
q AS (
  SELECT region, model, count(*) AS n, quantile_cont(price, 0.25) AS q1,
         quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
  FROM gas_quotes GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.region, f.model, f.n, f.q1, f.median, f.q3,
       CAST(min(CASE WHEN g.price >= f.lo THEN g.price END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN g.price <= f.hi THEN g.price END) AS DOUBLE) AS upper_whisker,
       count(CASE WHEN g.price < f.lo OR g.price > f.hi THEN 1 END) AS outliers
FROM f JOIN gas_quotes g ON g.region = f.region AND g.model = f.model
GROUP BY f.region, f.model, f.n, f.q1, f.median, f.q3""")

NEW_GAS_ROWS_SQL = _with(FLAT_GAS_CTE, """,
m AS (SELECT CAST(date_trunc('month', max(valid_date)) AS DATE) AS cur FROM flat_gas),
cur AS (SELECT f.* FROM flat_gas f, m WHERE CAST(date_trunc('month', f.valid_date) AS DATE) = m.cur),
prev AS (SELECT f.* FROM flat_gas f, m
         WHERE CAST(date_trunc('month', f.valid_date) AS DATE) = CAST(m.cur - INTERVAL 1 MONTH AS DATE))
SELECT DISTINCT company_id, commune_id, size, gas_type, price, valid_date FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.company_id IS NOT DISTINCT FROM c.company_id
                  AND p.commune_id IS NOT DISTINCT FROM c.commune_id
                  AND p.size IS NOT DISTINCT FROM c.size AND p.gas_type IS NOT DISTINCT FROM c.gas_type)""")

GAS_PRICE_HISTORY_LOAD_SQL = _with(FLAT_GAS_CTE, """
SELECT DISTINCT trim(company_id) AS company_id, trim(brand) AS brand, trim(gas_type) AS gas_type,
       size, trim(unit) AS unit, trim(commune_id) AS commune_id, trim(region) AS region, price, valid_date
FROM flat_gas""")

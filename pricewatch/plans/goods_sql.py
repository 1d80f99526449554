"""Reference SQL (DuckDB dialect) stating what the goods jobs return.

Each constant is one query over the raw tables registered as views under their own
names. Tests run them next to the Spark jobs and compare the results. Shared steps
are written once as common table expressions and composed.
"""

SCANNED_CTE = r"""
scanned AS (
  SELECT *, TRY_CAST(try_strptime(regexp_extract(source_file, '(\d{2}-\d{2}-\d{4})', 1), '%d-%m-%Y') AS DATE) AS report_date
  FROM shop_quotes WHERE NOT starts_with(source_file, '~$')
)"""

TAGGED_CTE = SCANNED_CTE + r""",
distinct_rows AS (SELECT DISTINCT * FROM scanned),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY report_date, product_code, store_id, product_url
    ORDER BY captured_at, price NULLS LAST, category NULLS LAST, store_name NULLS LAST,
             product_name NULLS LAST, agreement_price NULLS LAST, ranking NULLS LAST,
             alt_product NULLS LAST, source_file NULLS LAST) AS rn
  FROM distinct_rows
),
valid AS (SELECT * FROM ranked WHERE rn = 1 AND price > 0 AND store_name IS NOT NULL),
scored AS (
  SELECT *, avg(price) OVER (PARTITION BY report_date, product_code) AS mean_price FROM valid
),
flagged AS (
  SELECT *, 100 * (price / mean_price - 1) AS deviation,
         max(CASE WHEN 100 * (price / mean_price - 1) < -70 OR 100 * (price / mean_price - 1) > 70
                  THEN 1 ELSE 0 END) OVER (PARTITION BY report_date, product_code) AS review
  FROM scored
),
clean AS (
  SELECT report_date, product_code, store_id, trim(category) AS category, product_url,
         captured_at, price
  FROM flagged WHERE review = 0
)"""

ORDER_LINES_CTE = r"""
rates AS (SELECT DISTINCT upper(trim(currency)) AS currency, date_from, date_to, value FROM exchange_rates),
hdr AS (
  SELECT order_id, order_code, CAST(sent_at AS DATE) AS order_date, upper(trim(currency)) AS currency,
         buyer_org, seller_org
  FROM order_headers
  WHERE justify_type = 703 AND is_integrated = 2 AND buyer_status IN (4, 5, 6, 7, 12)
    AND sent_at IS NOT NULL
),
fx_keys AS (SELECT DISTINCT currency, order_date FROM hdr WHERE currency <> 'CLP'),
fx AS (
  SELECT currency, order_date, rate, rate_from FROM (
    SELECT k.currency, k.order_date, r.value AS rate, r.date_from AS rate_from,
           row_number() OVER (PARTITION BY k.currency, k.order_date
                              ORDER BY r.date_from DESC NULLS LAST, r.date_to DESC NULLS LAST,
                                       r.value DESC NULLS LAST) AS rn
    FROM fx_keys k LEFT JOIN rates r ON r.currency = k.currency AND r.date_to <= k.order_date
  ) WHERE rn = 1
),
raw_lines AS (
  SELECT i.item_id, i.order_id, h.order_code, h.order_date, i.tender_id, i.agreement_id,
         CASE WHEN regexp_matches(trim(regexp_extract(i.description, '^[^(]*\(([^)]*)\)', 1)), '^[0-9]+$')
              THEN TRY_CAST(trim(regexp_extract(i.description, '^[^(]*\(([^)]*)\)', 1)) AS BIGINT) END
           AS product_id,
         upper(trim(b.legal_name)) AS buyer, upper(trim(s.legal_name)) AS seller, h.currency,
         i.quantity,
         CASE WHEN h.currency = 'CLP' THEN CAST(i.total_amount AS DOUBLE)
              ELSE CAST(i.total_amount AS DOUBLE) * fx.rate END AS amount_clp
  FROM order_items i
  JOIN hdr h ON h.order_id = i.order_id
  LEFT JOIN organizations b ON b.org_code = h.buyer_org
  LEFT JOIN organizations s ON s.org_code = h.seller_org
  LEFT JOIN fx ON fx.currency = h.currency AND fx.order_date = h.order_date
),
eligible AS (
  SELECT *, CASE WHEN quantity <> 0 THEN amount_clp / quantity END AS unit_net FROM raw_lines
)"""

TOP80_CTE = ORDER_LINES_CTE + r""",
periods AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS period FROM eligible),
pareto_spend AS (
  SELECT p.period, l.agreement_id, l.product_id, sum(l.amount_clp) AS spend
  FROM periods p JOIN eligible l
    ON l.order_date >= CAST(p.period - INTERVAL 6 MONTH AS DATE) AND l.order_date <= p.period
  WHERE l.agreement_id IS NOT NULL AND l.product_id IS NOT NULL
  GROUP BY ALL HAVING sum(l.amount_clp) IS NOT NULL
),
pareto_cum AS (
  SELECT *, sum(spend) OVER (PARTITION BY period, agreement_id ORDER BY spend DESC
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_spend,
            sum(spend) OVER (PARTITION BY period, agreement_id) AS total_spend
  FROM pareto_spend
),
top80 AS (
  SELECT period, agreement_id, product_id, spend, cum_spend, total_spend,
         CASE WHEN cum_spend / total_spend <= 0.8 OR cum_spend - spend <= 0.8 * total_spend
              THEN 1 ELSE 0 END AS is_top80
  FROM pareto_cum
)"""

GOODS_LEDGER_CTE = TAGGED_CTE + "," + TOP80_CTE + r""",
bench AS (
  SELECT report_date, product_code, avg(price) AS benchmark, count(DISTINCT store_id) AS n_sources
  FROM clean GROUP BY ALL
),
food AS (SELECT DISTINCT product_code FROM scanned WHERE lower(strip_accents(trim(category))) = 'food'),
ledger_b AS (
  SELECT l.*, b.benchmark, b.n_sources, f.product_code IS NOT NULL AS is_food
  FROM eligible l
  LEFT JOIN bench b ON b.product_code = l.product_id
                   AND b.report_date = CAST(date_trunc('week', l.order_date) AS DATE) + 6
  LEFT JOIN food f ON f.product_code = l.product_id
  WHERE l.agreement_id IS DISTINCT FROM 5810
),
ledger_p AS (
  SELECT *, CASE WHEN benchmark IS NOT NULL THEN
                 CASE WHEN is_food THEN unit_net ELSE unit_net * 1.19 END END AS unit_price
  FROM ledger_b
),
goods AS (
  SELECT l.item_id, l.order_id, l.order_date, l.agreement_id, l.product_id, l.quantity,
         l.amount_clp, l.unit_net, l.benchmark, l.n_sources, l.unit_price,
         (l.benchmark - l.unit_price) / l.benchmark AS saving_rate,
         (l.benchmark - l.unit_price) * l.quantity AS saving_amount,
         COALESCE((l.benchmark - l.unit_price) / l.benchmark > -0.5
                  AND (l.benchmark - l.unit_price) / l.benchmark < 0.6, false) AS in_band,
         t.is_top80
  FROM ledger_p l
  LEFT JOIN top80 t ON t.period = CAST(date_trunc('month', l.order_date) AS DATE)
                   AND t.agreement_id = l.agreement_id AND t.product_id = l.product_id
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body


SCAN_QUOTE_FILES_SQL = _with(SCANNED_CTE, """
SELECT product_code, store_id, category, captured_at, store_name, price, source_file, report_date
FROM scanned""")

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM shop_quotes"

KEEP_ONE_CAPTURE_SQL = _with(SCANNED_CTE, """
SELECT report_date, product_code, store_id, product_url, captured_at, price FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date, product_code, store_id, product_url
                               ORDER BY captured_at, price NULLS LAST) AS rn
  FROM scanned) WHERE rn = 1""")

FILTER_VALID_QUOTES_SQL = """
SELECT product_code, store_id, store_name, captured_at, price, source_file
FROM shop_quotes WHERE price > 0 AND store_name IS NOT NULL"""

QUARANTINE_OUTLIERS_SQL = _with(TAGGED_CTE, """
SELECT report_date, product_code, store_id, product_url, price, mean_price, deviation,
       review = 1 AS review
FROM flagged""")

CLEAN_SHOP_QUOTES_SQL = _with(TAGGED_CTE, "SELECT * FROM clean")

CLEANING_FUNNEL_SQL = _with(TAGGED_CTE, """,
counts AS (
  SELECT s.report_date,
         (SELECT count(*) FROM scanned x WHERE x.report_date IS NOT DISTINCT FROM s.report_date) AS n_in,
         (SELECT count(*) FROM distinct_rows x WHERE x.report_date IS NOT DISTINCT FROM s.report_date) AS n_distinct,
         (SELECT count(*) FROM ranked x WHERE x.rn = 1 AND x.report_date IS NOT DISTINCT FROM s.report_date) AS n_winners,
         (SELECT count(*) FROM valid x WHERE x.report_date IS NOT DISTINCT FROM s.report_date) AS n_valid,
         (SELECT count(*) FROM flagged x WHERE x.review = 0 AND x.report_date IS NOT DISTINCT FROM s.report_date) AS n_kept
  FROM (SELECT DISTINCT report_date FROM scanned) s
)
SELECT report_date, stage, CAST(n AS BIGINT) AS rows FROM (
  SELECT report_date, 'duplicates' AS stage, n_in - n_distinct AS n FROM counts
  UNION ALL SELECT report_date, 'repeat_captures', n_distinct - n_winners FROM counts
  UNION ALL SELECT report_date, 'invalid', n_winners - n_valid FROM counts
  UNION ALL SELECT report_date, 'outliers', n_valid - n_kept FROM counts
  UNION ALL SELECT report_date, 'kept', n_kept FROM counts)""")

PRODUCT_BENCHMARK_SQL = _with(TAGGED_CTE, """
SELECT report_date, product_code, min(category) AS category, avg(price) AS benchmark,
       count(DISTINCT store_id) AS n_sources
FROM clean GROUP BY report_date, product_code""")

QUOTE_PROFILE_SQL = _with(SCANNED_CTE, """
SELECT report_date, trim(category) AS category, count(DISTINCT product_code) AS products,
       count(*) AS quotes,
       CASE WHEN count(DISTINCT product_code) > 0
            THEN count(*) / count(DISTINCT product_code) END AS quotes_per_product
FROM scanned GROUP BY ALL""")

FIRST_SEEN_PRODUCTS_SQL = _with(SCANNED_CTE, """,
firsts AS (
  SELECT product_code, min(report_date) AS report_date FROM scanned
  WHERE product_code IS NOT NULL AND report_date IS NOT NULL GROUP BY product_code
),
cats AS (
  SELECT f.product_code, f.report_date, min(trim(s.category)) AS category
  FROM firsts f JOIN scanned s ON s.product_code = f.product_code AND s.report_date = f.report_date
  GROUP BY ALL
)
SELECT report_date, category, count(*) AS new_products FROM cats GROUP BY ALL""")

REPORTS_PER_CATEGORY_SQL = _with(SCANNED_CTE, """
SELECT trim(category) AS category, count(DISTINCT report_date) AS reports FROM scanned GROUP BY ALL""")

RECODE_CATEGORIES_SQL = """
WITH cats AS (SELECT DISTINCT category, lower(strip_accents(trim(category))) AS base FROM shop_quotes),
known AS (SELECT DISTINCT base FROM cats WHERE base IS NOT NULL)
SELECT c.category,
       CASE WHEN ends_with(c.base, 's') AND left(c.base, length(c.base) - 1) IN (SELECT base FROM known)
            THEN left(c.base, length(c.base) - 1) ELSE c.base END AS label
FROM cats c"""

ELIGIBLE_ORDER_LINES_SQL = _with(ORDER_LINES_CTE, """
SELECT item_id, order_id, order_code, order_date, tender_id, agreement_id, product_id, buyer,
       seller, currency, quantity, amount_clp, unit_net FROM eligible""")

EXTRACT_PRODUCT_IDS_SQL = r"""
SELECT item_id,
       CASE WHEN regexp_matches(trim(regexp_extract(description, '^[^(]*\(([^)]*)\)', 1)), '^[0-9]+$')
            THEN TRY_CAST(trim(regexp_extract(description, '^[^(]*\(([^)]*)\)', 1)) AS BIGINT) END
         AS product_id
FROM order_items"""

CONVERT_CURRENCY_ASOF_SQL = """
WITH rates AS (SELECT DISTINCT upper(trim(currency)) AS currency, date_from, date_to, value FROM exchange_rates),
keys AS (
  SELECT DISTINCT upper(trim(currency)) AS currency, CAST(sent_at AS DATE) AS order_date
  FROM order_headers WHERE sent_at IS NOT NULL AND upper(trim(currency)) <> 'CLP'
)
SELECT currency, order_date, rate, rate_from FROM (
  SELECT k.currency, k.order_date, r.value AS rate, r.date_from AS rate_from,
         row_number() OVER (PARTITION BY k.currency, k.order_date
                            ORDER BY r.date_from DESC NULLS LAST, r.date_to DESC NULLS LAST,
                                     r.value DESC NULLS LAST) AS rn
  FROM keys k LEFT JOIN rates r ON r.currency = k.currency AND r.date_to <= k.order_date
) WHERE rn = 1"""

EXCLUDE_PRODUCTS_SQL = _with(ORDER_LINES_CTE, "SELECT item_id, product_id FROM eligible")

ASSIGN_REPORT_WEEK_SQL = """
SELECT order_id, order_date, week_start,
       least(week_start + 6, CAST(last_day(order_date) AS DATE)) AS week_end,
       week_start - 1 AS report_date, CAST(date_trunc('month', order_date) AS DATE) AS month
FROM (SELECT order_id, CAST(sent_at AS DATE) AS order_date,
             CAST(date_trunc('week', CAST(sent_at AS DATE)) AS DATE) AS week_start
      FROM order_headers WHERE sent_at IS NOT NULL)"""

SPEND_BY_TENDER_SQL = _with(ORDER_LINES_CTE, """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, tender_id,
       sum(amount_clp) AS spend, count(*) AS lines
FROM eligible GROUP BY ALL""")

TOP80_PRODUCT_FLAGS_SQL = _with(TOP80_CTE, "SELECT * FROM top80")

GOODS_WEEKLY_SAVINGS_SQL = _with(GOODS_LEDGER_CTE, "SELECT * FROM goods")

GOODS_LINE_SAVINGS_SQL = _with(GOODS_LEDGER_CTE,
                               "SELECT item_id, unit_price, saving_rate, saving_amount FROM goods")

FILTER_BAND_SQL = _with(GOODS_LEDGER_CTE, """
SELECT item_id, saving_rate FROM goods WHERE saving_rate > -0.5 AND saving_rate < 0.6""")

WEEKLY_SAVINGS_SUMMARY_SQL = _with(GOODS_LEDGER_CTE, """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week, agreement_id,
       sum(CASE WHEN in_band THEN amount_clp END) AS monitored,
       sum(amount_clp) AS transacted,
       sum(CASE WHEN in_band THEN amount_clp END) / NULLIF(sum(amount_clp), 0) AS coverage,
       sum(CASE WHEN in_band THEN saving_amount END) AS saving,
       sum(CASE WHEN in_band THEN saving_rate * amount_clp END)
         / NULLIF(sum(CASE WHEN in_band AND saving_rate IS NOT NULL THEN amount_clp END), 0) AS rate,
       count(DISTINCT CASE WHEN in_band THEN product_id END) AS products
FROM goods GROUP BY ALL HAVING count(CASE WHEN in_band THEN 1 END) > 0""")

_REVIEW_BODY = """
SELECT agreement_id, product_id, count(*) AS lines, min(unit_price) AS min_unit_price,
       max(unit_price) AS max_unit_price, avg(benchmark) AS mean_benchmark,
       sum(saving_rate * amount_clp)
         / NULLIF(sum(CASE WHEN saving_rate IS NOT NULL THEN amount_clp END), 0) AS rate,
       sum(amount_clp) AS amount
FROM goods WHERE {cond} GROUP BY ALL"""

OVERPRICED_PRODUCTS_SQL = _with(GOODS_LEDGER_CTE, _REVIEW_BODY.format(cond="saving_rate < 0"))

SUSPICIOUS_SAVINGS_SQL = _with(GOODS_LEDGER_CTE, _REVIEW_BODY.format(cond="saving_rate > 0.6"))

OVERPRICED_PRODUCT_QUOTES_SQL = _with(GOODS_LEDGER_CTE, """
SELECT report_date, product_code, store_id, product_url, captured_at, price FROM clean
WHERE product_code IN (SELECT product_id FROM goods WHERE saving_rate < 0)""")

UNMONITORED_PRODUCTS_SQL = _with(GOODS_LEDGER_CTE, """
SELECT agreement_id, benchmark IS NOT NULL AS has_benchmark, is_top80,
       count(DISTINCT product_id) AS products, count(*) AS lines
FROM goods GROUP BY ALL""")

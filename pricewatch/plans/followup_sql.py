"""Reference SQL (DuckDB) for follow-up jobs: what each job returns."""

from pricewatch.plans import goods_sql, reports_sql

REPEATED_LINE_IMPACT_SQL = f"""WITH {goods_sql.GOODS_LEDGER_CTE},
marked AS (
  SELECT item_id, row_number() OVER (PARTITION BY order_id, tender_id, agreement_id, description, item_name, quantity,
                                     total_amount ORDER BY item_id) > 1 AS repeat
  FROM order_items
)
SELECT agreement_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE repeat) AS repeats, coalesce(sum(amount_clp), 0) AS spend,
       coalesce(sum(amount_clp) FILTER (WHERE repeat), 0) AS repeated_spend,
       coalesce(sum(saving_amount) FILTER (WHERE in_band), 0) AS saving,
       coalesce(sum(saving_amount) FILTER (WHERE in_band AND repeat), 0) AS repeated_saving
FROM goods JOIN marked USING (item_id) GROUP BY ALL"""

SAVING_ERROR_MARGIN_SQL = f"""WITH {goods_sql.GOODS_LEDGER_CTE},
lines AS (
  SELECT agreement_id, CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, quantity, saving_amount,
         CAST(date_trunc('week', order_date) AS DATE) + 6 AS report_date
  FROM goods WHERE in_band
),
used AS (
  SELECT agreement_id, month, report_date, product_id, sum(quantity) AS q, sum(saving_amount) AS saving
  FROM lines GROUP BY ALL
),
spread AS (
  SELECT u.agreement_id, u.month, u.report_date, u.product_id, u.q, u.saving, count(c.price) AS n, var_samp(c.price) AS s2
  FROM used u LEFT JOIN clean c ON c.report_date = u.report_date AND c.product_code = u.product_id GROUP BY ALL
)
SELECT agreement_id, month, count(*) AS benchmarks, sum(saving) AS saving,
       sqrt(sum(q * q * s2 / n) FILTER (WHERE n >= 2)) AS standard_error,
       coalesce(sum(saving) FILTER (WHERE n = 1), 0) AS single_quote_saving
FROM spread GROUP BY ALL"""

YEAR_TO_DATE_CHANGE_SQL = f"""WITH {reports_sql.REPORT_CTE},
months AS (
  SELECT convenio AS agreement, strptime(datekey, '%Y%m%d') AS month, max(strptime(datekey, '%Y%m%d')) OVER () AS last,
         total_ahorro AS s, total_monitoreado AS m, monto_transado AS t FROM fact
),
both_years AS (
  SELECT *, year(month) = year(last) AS now FROM months
  WHERE month(month) <= month(last) AND year(month) IN (year(last), year(last) - 1)
),
sums AS (
  SELECT agreement, coalesce(sum(s) FILTER (WHERE now), 0) AS s1, coalesce(sum(s) FILTER (WHERE NOT now), 0) AS s0,
         nullif(sum(m) FILTER (WHERE now), 0) AS m1, nullif(sum(m) FILTER (WHERE NOT now), 0) AS m0,
         nullif(sum(t) FILTER (WHERE now), 0) AS t1, nullif(sum(t) FILTER (WHERE NOT now), 0) AS t0
  FROM both_years GROUP BY agreement
)
SELECT agreement, s1 AS saving, s0 AS saving_before, (t1 - t0) * s0 / t0 + 0 * m0 * m1 AS spend_effect,
       t1 * (m1 / t1 - m0 / t0) * s0 / m0 AS coverage_effect, m1 * (s1 / m1 - s0 / m0) + 0 * t0 * t1 AS yield_effect
FROM sums"""

"""Reference SQL (DuckDB dialect) stating what the monthly report jobs return."""

from pricewatch.operators.reports import month_labels
from pricewatch.plans import fuel_sql, gas_sql, goods_sql

REPORT_CTE = (goods_sql.GOODS_LEDGER_CTE + "," + fuel_sql.LEDGER_CTE + "," + gas_sql.FLAT_GAS_CTE
              + "," + gas_sql.GAS_TAIL_CTE + ",\nnorm_all AS ("
              + fuel_sql.NORMALIZE_TEMPLATE.format(source="fuel_statements") + r"""),
fuel_ids AS (
  SELECT *, row_number() OVER (ORDER BY month NULLS FIRST, txn_date NULLS FIRST, station_id NULLS FIRST,
                               fuel NULLS FIRST, litres NULLS FIRST, amount NULLS FIRST,
                               source_file NULLS FIRST, station_ref NULLS FIRST) AS line_no
  FROM fuel
),
ledger AS (
  SELECT 'G' || CAST(item_id AS VARCHAR) AS line_id, 'goods' AS flow, CAST(agreement_id AS VARCHAR) AS agreement,
         CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, amount_clp AS amount,
         saving_rate, saving_amount, is_top80
  FROM goods WHERE in_band
  UNION ALL
  SELECT 'F' || CAST(line_no AS VARCHAR), 'fuel', 'FUEL', month, CAST(NULL AS BIGINT), amount, saving_rate,
         saving_amount, 1
  FROM fuel_ids WHERE priced
  UNION ALL
  SELECT 'S' || CAST(item_id AS VARCHAR), 'gas', '5810', CAST(date_trunc('month', order_date) AS DATE),
         product_id, unit_net * quantity, saving_rate, saving_amount, 1
  FROM gas
),
transacted AS (
  SELECT CAST(agreement_id AS VARCHAR) AS agreement, CAST(date_trunc('month', order_date) AS DATE) AS month,
         sum(amount_clp) AS transacted
  FROM eligible WHERE agreement_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'FUEL', CAST(date_trunc('month', txn_date) AS DATE), sum(amount)
  FROM norm_all WHERE amount > 0 AND txn_date IS NOT NULL GROUP BY ALL
),
fact_keys AS (SELECT agreement, month FROM ledger UNION SELECT agreement, month FROM transacted),
fact_measured AS (
  SELECT agreement, month, sum(CASE WHEN saving_rate IS NOT NULL THEN amount END) AS tm,
         sum(saving_amount) AS ta, sum(saving_rate * amount) AS num
  FROM ledger GROUP BY ALL
),
fact AS (
  SELECT strftime(k.month, '%Y%m%d') AS datekey, k.agreement AS convenio, m.tm AS total_monitoreado,
         t.transacted AS monto_transado, m.tm / NULLIF(t.transacted, 0) AS cobertura,
         coalesce(m.ta, 0) AS total_ahorro, m.num / NULLIF(m.tm, 0) AS ahorro_promedio
  FROM fact_keys k
  LEFT JOIN fact_measured m ON m.agreement IS NOT DISTINCT FROM k.agreement AND m.month IS NOT DISTINCT FROM k.month
  LEFT JOIN transacted t ON t.agreement IS NOT DISTINCT FROM k.agreement AND t.month IS NOT DISTINCT FROM k.month
),
usd AS (
  SELECT make_date(year, month, 1) AS month, max(clp_value) AS usd_rate FROM monthly_rates
  WHERE upper(trim(currency)) = 'USD' GROUP BY ALL
)""")


def _with(body: str) -> str:
    return "WITH " + REPORT_CTE.strip() + "\n" + body


CONSOLIDATE_LEDGER_SQL = _with("SELECT * FROM ledger")

MONTHLY_TRANSACTED_SQL = _with("SELECT * FROM transacted")

MONTH_SAVINGS_SUMMARY_SQL = _with("""
SELECT l.agreement, l.month, l.monitored, l.saving, l.rate_num / NULLIF(l.monitored, 0) AS rate, l.products,
       t.transacted, l.monitored / NULLIF(t.transacted, 0) AS coverage
FROM (SELECT agreement, month, sum(amount) AS monitored, sum(saving_amount) AS saving,
             sum(saving_rate * amount) AS rate_num, count(DISTINCT product_id) AS products
      FROM ledger WHERE saving_rate > -2 AND saving_rate < 0.8 GROUP BY ALL) l
LEFT JOIN transacted t ON t.agreement = l.agreement AND t.month = l.month""")

MONTHLY_SAVINGS_FACT_SQL = _with("SELECT * FROM fact")

HEADLINE_TOTALS_SQL = _with("""
SELECT coalesce(sum(l.saving_amount), 0) AS saving,
       sum(CASE WHEN l.saving_rate IS NOT NULL THEN l.amount END) AS monitored,
       (SELECT sum(transacted) FROM transacted) AS transacted,
       sum(CASE WHEN l.saving_rate IS NOT NULL THEN l.amount END) / NULLIF((SELECT sum(transacted) FROM transacted), 0) AS coverage,
       sum(l.saving_rate * l.amount) / NULLIF(sum(CASE WHEN l.saving_rate IS NOT NULL THEN l.amount END), 0) AS rate,
       sum(l.saving_amount / u.usd_rate) AS saving_usd,
       sum(CASE WHEN l.saving_rate IS NOT NULL THEN l.amount / u.usd_rate END) AS monitored_usd
FROM ledger l LEFT JOIN usd u ON u.month = l.month""")

MONTHLY_USD_CONVERSION_SQL = _with("""
SELECT l.line_id, u.usd_rate, l.amount / u.usd_rate AS amount_usd, l.saving_amount / u.usd_rate AS saving_usd
FROM ledger l LEFT JOIN usd u ON u.month = l.month""")

SPEND_WEIGHTS_SQL = _with("""
SELECT l.line_id, l.agreement, l.month, l.amount, l.amount / NULLIF(t.total, 0) AS weight,
       l.saving_rate * (l.amount / NULLIF(t.total, 0)) AS weighted_rate
FROM ledger l JOIN (SELECT agreement, month, sum(amount) AS total FROM ledger GROUP BY ALL) t
  ON t.agreement IS NOT DISTINCT FROM l.agreement AND t.month IS NOT DISTINCT FROM l.month""")

SAVINGS_INDICES_SQL = _with("""
SELECT CAST(strptime(datekey, '%Y%m%d') AS DATE) AS month,
       sum(CASE WHEN ahorro_promedio IS NOT NULL AND total_monitoreado IS NOT NULL THEN ahorro_promedio * total_monitoreado END)
         / NULLIF(sum(CASE WHEN ahorro_promedio IS NOT NULL AND total_monitoreado IS NOT NULL THEN total_monitoreado END), 0) AS rate_by_monitored,
       sum(CASE WHEN ahorro_promedio IS NOT NULL AND monto_transado IS NOT NULL THEN ahorro_promedio * monto_transado END)
         / NULLIF(sum(CASE WHEN ahorro_promedio IS NOT NULL AND monto_transado IS NOT NULL THEN monto_transado END), 0) AS rate_by_transacted,
       sum(CASE WHEN monto_transado IS NOT NULL THEN total_ahorro END)
         / NULLIF(sum(CASE WHEN total_ahorro IS NOT NULL THEN monto_transado END), 0) AS saving_over_transacted,
       sum(CASE WHEN total_monitoreado IS NOT NULL THEN total_ahorro END)
         / NULLIF(sum(CASE WHEN total_ahorro IS NOT NULL THEN total_monitoreado END), 0) AS saving_over_monitored,
       sum(total_ahorro) AS saving
FROM fact GROUP BY ALL""")

PIVOT_SPEND_BY_MONTH_SQL = _with(
    "SELECT agreement, "
    + ", ".join(f"sum(CASE WHEN strftime(month, '%Y_%m') = '{m}' THEN transacted END) AS \"{m}\""
                for m in month_labels())
    + " FROM transacted GROUP BY agreement")

SAVINGS_DENSITY_SQL = _with(""",
drates AS (SELECT agreement, saving_rate AS x FROM ledger WHERE saving_rate IS NOT NULL),
dstats AS (
  SELECT agreement, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM drates GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
bw AS (
  SELECT *, 0.9 * CASE WHEN q3 - q1 > 0 THEN least(sd, (q3 - q1) / 1.34) ELSE sd END * pow(n, -0.2) AS h
  FROM dstats
),
dgrid AS (
  SELECT agreement, n, h, p.point, lo - 3 * h + p.point * (hi - lo + 6 * h) / 511 AS g
  FROM bw, range(512) AS p(point)
)
SELECT g.agreement, CAST(g.point AS INTEGER) AS point, g.g AS rate,
       sum(exp(-0.5 * ((g.g - r.x) / g.h) * ((g.g - r.x) / g.h))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM dgrid g JOIN drates r ON r.agreement IS NOT DISTINCT FROM g.agreement
GROUP BY g.agreement, g.point, g.g, g.n, g.h""")

FORMAT_REPORT_COLUMNS_SQL = _with("""
SELECT datekey, convenio,
       '$' || translate(format('{:,.1f}', round_even(total_monitoreado / 1e6, 1) + 0.0), ',.', '.,') AS monitored_text,
       '$' || translate(format('{:,.1f}', round_even(total_ahorro / 1e6, 1) + 0.0), ',.', '.,') AS saving_text,
       translate(format('{:,.1f}', round_even(cobertura * 100, 1) + 0.0), ',.', '.,') || '%' AS coverage_text,
       translate(format('{:,.1f}', round_even(ahorro_promedio * 100, 1) + 0.0), ',.', '.,') || '%' AS rate_text
FROM fact""")

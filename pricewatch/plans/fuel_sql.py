"""Reference SQL (DuckDB dialect) stating what the fuel and price-history jobs return."""

FLAT_CTE = r"""
flat AS (
  SELECT * FROM (
    SELECT s.snapshot_id, s.load_date,
           lower(trim(json_extract_string(s.body, '$.codigo'))) AS station_id,
           json_extract_string(s.body, '$.distribuidor.marca') AS brand,
           json_extract_string(s.body, '$.ubicacion.nombre_region') AS region,
           TRY_CAST(trim(json_extract_string(s.body, '$.ubicacion.latitud')) AS DOUBLE) AS latitude,
           TRY_CAST(trim(json_extract_string(s.body, '$.ubicacion.longitud')) AS DOUBLE) AS longitude,
           f.fuel,
           TRY_CAST(trim(json_extract_string(s.body, '$.precios."' || f.fuel || '".precio')) AS DOUBLE) AS price,
           TRY_CAST(json_extract_string(s.body, '$.precios."' || f.fuel || '".fecha_actualizacion') AS DATE) AS valid_from,
           json_extract_string(s.body, '$.precios."' || f.fuel || '".hora_actualizacion') AS valid_time
    FROM station_snapshots s CROSS JOIN (VALUES ('93'), ('95'), ('97'), ('DI')) AS f(fuel)
  ) WHERE price IS NOT NULL
)"""

PANEL_CTE = r"""
dist AS (SELECT DISTINCT station_id, fuel, valid_from, valid_time, price FROM price_history),
own AS (
  SELECT station_id, fuel, valid_from, price AS own_price FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, fuel, valid_from
                                 ORDER BY coalesce(valid_time, '00:00:00') DESC, price DESC) AS rn
    FROM dist) WHERE rn = 1
),
last_change AS (SELECT max(valid_from) AS d FROM dist),
grid AS (
  SELECT b.station_id, b.fuel, CAST(unnest(generate_series(CAST(b.first_day AS TIMESTAMP),
                                                           CAST(l.d AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT station_id, fuel, min(valid_from) AS first_day FROM own GROUP BY ALL) b, last_change l
),
panel AS (
  SELECT g.station_id, g.fuel, g.day,
         CASE WHEN o.own_price > 200 AND o.own_price < 2000 THEN o.own_price END AS price,
         o.valid_from = g.day AS changed
  FROM grid g ASOF LEFT JOIN own o
    ON o.station_id = g.station_id AND o.fuel = g.fuel AND g.day >= o.valid_from
)"""

NORMALIZE_TEMPLATE = r"""
SELECT source_file, supplier, station_ref,
       CASE WHEN supplier = 'B' THEN
              CASE rtrim(product) WHEN 'GASOLINA 93' THEN '93' WHEN 'GASOLINA 95' THEN '95'
                   WHEN 'GASOLINA 97' THEN '97' WHEN 'PETROLEO DIESEL' THEN '99' ELSE 'OTHER' END
            ELSE CASE trim(product) WHEN '103' THEN '93' WHEN '105' THEN '95' WHEN '107' THEN '97'
                      WHEN '311' THEN '99' ELSE 'OTHER' END END AS fuel,
       CASE WHEN supplier = 'B' THEN b_litres ELSE a_litres END AS litres,
       CASE WHEN supplier = 'B' THEN b_amount
            ELSE TRY_CAST(trim(amount_text) AS DOUBLE) - coalesce(TRY_CAST(trim(discount_text) AS DOUBLE), 0) * a_litres
       END AS amount,
       CASE WHEN supplier = 'B' THEN CAST(coalesce(try_strptime(d, '%d/%m/%Y'), try_strptime(d, '%d-%m-%Y')) AS DATE)
            ELSE CAST(coalesce(try_strptime(d, '%Y-%m-%d'), try_strptime(d, '%Y%m%d')) AS DATE) END AS txn_date,
       CASE WHEN length(digits) >= 8
            THEN substr(digits, 1, 2) || '.' || substr(digits, 3, 3) || '.' || substr(digits, 6, 3) END AS tax_id
FROM (
  SELECT *, TRY_CAST(trim(volume_text) AS DOUBLE) AS a_litres,
         TRY_CAST(replace(replace(regexp_replace(trim(volume_text), '[$\s]', '', 'g'), '.', ''), ',', '.') AS DOUBLE) AS b_litres,
         TRY_CAST(replace(replace(regexp_replace(trim(amount_text), '[$\s]', '', 'g'), '.', ''), ',', '.') AS DOUBLE) AS b_amount,
         regexp_extract(trim(txn_date_text), '^([^\sT]+)', 1) AS d,
         regexp_replace(split_part(tax_id, '-', 1), '[^0-9]', '', 'g') AS digits
  FROM {source}
) WHERE NOT coalesce(supplier = 'B' AND trim(product) = 'KEROSENE', false)"""

LEDGER_CTE = PANEL_CTE + r""",
st AS (SELECT DISTINCT * FROM fuel_statements),
norm_st AS (""" + NORMALIZE_TEMPLATE.format(source="st") + r"""),
xw AS (SELECT DISTINCT supplier_station_id, station_id FROM station_crosswalk),
matched AS (
  SELECT n.*, x.station_id FROM norm_st n JOIN xw x ON x.supplier_station_id = n.station_ref
  WHERE n.fuel <> 'OTHER' AND n.litres > 0 AND n.amount > 0
),
fuel_priced AS (
  SELECT m.*, p.price AS list_price, m.amount / m.litres AS paid
  FROM matched m LEFT JOIN panel p
    ON p.station_id = m.station_id AND p.day = m.txn_date
   AND p.fuel = CASE WHEN m.fuel = '99' THEN 'DI' ELSE m.fuel END
),
fuel AS (
  SELECT source_file, supplier, station_ref, station_id, fuel, txn_date,
         CAST(date_trunc('month', txn_date) AS DATE) AS month, litres, amount, paid, list_price,
         round_even(list_price - paid, 0) AS discount,
         round_even(list_price - paid, 0) * litres AS saving_amount,
         round_even(1 - paid / list_price, 3) AS saving_rate,
         COALESCE(list_price IS NOT NULL AND paid BETWEEN 200 AND 3000, false) AS priced
  FROM fuel_priced
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body


FLATTEN_STATION_FEED_SQL = _with(FLAT_CTE, "SELECT * FROM flat")

UNPIVOT_STATION_PRICES_SQL = _with(FLAT_CTE, "SELECT snapshot_id, fuel, price FROM flat")

DROP_UNPRICED_SQL = _with(FLAT_CTE, "SELECT DISTINCT snapshot_id, load_date FROM flat")

ADD_DATE_KEYS_SQL = _with(FLAT_CTE, """
SELECT snapshot_id, fuel, strftime(valid_from, '%Y%m%d') AS day_key,
       strftime(valid_from, '%Y%m') AS month_key,
       station_id || strftime(load_date, '%Y%m%d') AS snapshot_key
FROM flat""")

DAILY_MAX_PRICE_SQL = """
SELECT station_id, fuel, valid_from, max(price) AS max_price FROM price_history
WHERE valid_time IS NULL GROUP BY ALL"""

LATEST_PRICE_SLICE_SQL = """
SELECT station_id, fuel, valid_from, valid_time, price, seen_on FROM price_history
WHERE seen_on = (SELECT max(seen_on) FROM price_history)"""

HISTORY_LOAD_COUNTS_SQL = """
SELECT seen_on AS period, count(*) AS rows, count(DISTINCT station_id) AS stations
FROM price_history WHERE seen_on IS NOT NULL GROUP BY ALL"""

ADD_EVENT_TIMESTAMP_SQL = """
SELECT valid_from, valid_time,
       try_strptime(strftime(valid_from, '%Y-%m-%d') || ' ' || coalesce(valid_time, '00:00:00'),
                    '%Y-%m-%d %H:%M:%S') AS changed_at
FROM (SELECT DISTINCT valid_from, valid_time FROM price_history)"""

DROP_ALREADY_LOADED_SQL = _with(FLAT_CTE, """
SELECT DISTINCT f.station_id, f.fuel, f.valid_from, f.valid_time, f.price FROM flat f
WHERE NOT EXISTS (
  SELECT 1 FROM price_history h
  WHERE h.station_id IS NOT DISTINCT FROM f.station_id AND h.fuel IS NOT DISTINCT FROM f.fuel
    AND h.valid_from IS NOT DISTINCT FROM f.valid_from AND h.valid_time IS NOT DISTINCT FROM f.valid_time
    AND h.price IS NOT DISTINCT FROM f.price)""")

NEW_STATION_ROWS_SQL = _with(FLAT_CTE, """
SELECT DISTINCT f.station_id, f.fuel, f.valid_from, f.valid_time, f.price FROM flat f
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.station_id = f.station_id AND h.fuel = f.fuel)""")

ROWS_AFTER_HIGH_WATER_SQL = _with(FLAT_CTE, """,
hw AS (
  SELECT station_id, fuel, max((valid_from, coalesce(valid_time, '00:00:00'))) AS hw
  FROM price_history GROUP BY ALL
)
SELECT DISTINCT f.station_id, f.fuel, f.valid_from, f.valid_time, f.price
FROM flat f JOIN hw ON hw.station_id = f.station_id AND hw.fuel = f.fuel
WHERE (f.valid_from, coalesce(f.valid_time, '00:00:00')) > hw.hw""")

BACKFILL_VALID_TIME_SQL = _with(FLAT_CTE, """
SELECT h.station_id, h.fuel, h.valid_from,
       CASE WHEN h.valid_time IS NULL AND h.valid_from >= DATE '2024-01-01'
            THEN (SELECT min(f.valid_time) FROM flat f
                  WHERE f.station_id = h.station_id AND f.fuel = h.fuel
                    AND f.valid_from = h.valid_from AND f.price = h.price)
            ELSE h.valid_time END AS valid_time,
       h.price, h.seen_on
FROM price_history h""")

MERGE_PRICE_INTERVALS_SQL = _with(FLAT_CTE, """,
daily AS (SELECT station_id, fuel, load_date, arg_max(price, snapshot_id) AS price FROM flat GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS opens
  FROM daily WINDOW w AS (PARTITION BY station_id, fuel ORDER BY load_date)
),
islands AS (
  SELECT *, sum(opens) OVER (PARTITION BY station_id, fuel ORDER BY load_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM marked
)
SELECT station_id, fuel, any_value(price) AS price, min(load_date) AS first_seen,
       max(load_date) AS last_seen
FROM islands GROUP BY station_id, fuel, island""")

SNAPSHOT_HISTORY_SQL = "SELECT station_id, fuel, valid_from, price, seen_on FROM price_history"

DAILY_PRICE_PANEL_SQL = _with(PANEL_CTE, "SELECT * FROM panel")

NORMALIZE_FUEL_STATEMENTS_SQL = NORMALIZE_TEMPLATE.format(source="fuel_statements")

CLEAN_NUMERIC_TEXT_SQL = r"""
SELECT source_file, supplier, station_ref, amount_text,
       CASE WHEN supplier = 'B'
            THEN TRY_CAST(replace(replace(regexp_replace(trim(amount_text), '[$\s]', '', 'g'), '.', ''), ',', '.') AS DOUBLE)
            ELSE TRY_CAST(trim(amount_text) AS DOUBLE) END AS amount,
       volume_text,
       CASE WHEN supplier = 'B'
            THEN TRY_CAST(replace(replace(regexp_replace(trim(volume_text), '[$\s]', '', 'g'), '.', ''), ',', '.') AS DOUBLE)
            ELSE TRY_CAST(trim(volume_text) AS DOUBLE) END AS volume
FROM fuel_statements"""

PARSE_STATEMENT_DATES_SQL = r"""
SELECT txn_date_text,
       CAST(coalesce(try_strptime(d, '%Y-%m-%d'), try_strptime(d, '%Y%m%d'),
                     try_strptime(d, '%d/%m/%Y'), try_strptime(d, '%d-%m-%Y')) AS DATE) AS txn_date
FROM (SELECT DISTINCT txn_date_text, regexp_extract(trim(txn_date_text), '^([^\sT]+)', 1) AS d
      FROM fuel_statements)"""

NORMALIZE_TAX_IDS_SQL = """
SELECT tax_id, CASE WHEN length(digits) >= 8
                    THEN substr(digits, 1, 2) || '.' || substr(digits, 3, 3) || '.' || substr(digits, 6, 3) END
               AS tax_id_norm
FROM (SELECT DISTINCT tax_id, regexp_replace(split_part(tax_id, '-', 1), '[^0-9]', '', 'g') AS digits
      FROM fuel_statements WHERE tax_id IS NOT NULL)"""

STATION_MATCH_COVERAGE_SQL = "WITH norm AS (" + NORMALIZE_TEMPLATE.format(source="fuel_statements") + """),
refs AS (SELECT DISTINCT supplier_station_id FROM station_crosswalk),
lines AS (
  SELECT n.*, r.supplier_station_id IS NOT NULL AS mapped
  FROM norm n LEFT JOIN refs r ON r.supplier_station_id = n.station_ref WHERE n.amount > 0
)
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS lines,
       count(station_ref) AS lines_with_ref, count(CASE WHEN mapped THEN 1 END) AS mapped_lines,
       sum(amount) AS spend, sum(CASE WHEN mapped THEN amount END) AS mapped_spend,
       sum(CASE WHEN mapped THEN amount END) / NULLIF(sum(amount), 0) AS mapped_share
FROM lines GROUP BY ALL"""

FUEL_MONTHLY_SAVINGS_SQL = _with(LEDGER_CTE, """
SELECT source_file, supplier, station_ref, station_id, fuel, txn_date, month, litres, amount,
       paid, list_price, saving_amount, saving_rate, priced FROM fuel""")

FUEL_LINE_SAVINGS_SQL = _with(LEDGER_CTE, """
SELECT source_file, station_id, txn_date, fuel, CASE WHEN fuel = '99' THEN 'diesel' ELSE 'petrol' END AS kind,
       paid, discount, saving_amount, saving_rate FROM fuel""")

FUEL_LINE_IDS_SQL = _with(LEDGER_CTE, """
SELECT row_number() OVER (ORDER BY month NULLS FIRST, txn_date NULLS FIRST, station_id NULLS FIRST,
                          fuel NULLS FIRST, litres NULLS FIRST, amount NULLS FIRST,
                          source_file NULLS FIRST, station_ref NULLS FIRST) AS line_no,
       month, txn_date, station_id, fuel, litres, amount FROM fuel""")

FUEL_PRICE_HISTORY_STREAM_SQL = _with(FLAT_CTE, """,
hw AS (
  SELECT station_id, fuel, max((valid_from, coalesce(valid_time, '00:00:00'))) AS hw
  FROM price_history GROUP BY ALL
),
cand AS (
  SELECT f.station_id, f.fuel, f.valid_from, f.valid_time, f.price, f.load_date,
         (f.valid_from, coalesce(f.valid_time, '00:00:00')) AS o, hw.hw
  FROM flat f LEFT JOIN hw ON hw.station_id = f.station_id AND hw.fuel = f.fuel
),
prior AS (
  SELECT *, max(o) OVER (PARTITION BY station_id, fuel ORDER BY load_date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prev
  FROM cand
),
appended AS (
  SELECT station_id, fuel, valid_from, valid_time, price, min(load_date) AS seen_on FROM prior
  WHERE CASE WHEN hw IS NULL AND prev IS NULL THEN true
             WHEN hw IS NULL THEN o > prev
             WHEN prev IS NULL THEN o > hw
             ELSE o > hw AND o > prev END
  GROUP BY station_id, fuel, valid_from, valid_time, price
)
SELECT station_id, fuel, valid_from, valid_time, price, seen_on FROM price_history
UNION ALL SELECT * FROM appended""")

ARCHIVE_RAW_FEED_SQL = "SELECT snapshot_id, load_date, body FROM station_snapshots"

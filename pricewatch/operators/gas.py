"""Bottled gas: public price feed, weekly regional benchmarks and the gas ledger."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions import columns as C
from pricewatch.operators.quantiles import exact_quantiles

FLAT_COLUMNS = ["feed_row_id", "offer_index", "company_id", "company_name", "brand", "gas_type",
                "size", "unit", "price", "commune_id", "commune", "region_id", "region",
                "valid_date"]
QUOTE_COLUMNS = ["feed_row_id", "offer_index", "brand", "model", "region", "commune_id", "price",
                 "valid_date", "week"]
LEDGER_TYPES = {"item_id": "long", "order_id": "long", "order_date": "date", "week": "date", "product_id": "long",
                "brand": "string", "model": "string", "region": "string", "quantity": "double", "unit_net": "double",
                "unit_price": "double", "benchmark": "double", "saving_rate": "double", "saving_amount": "double"}
LEDGER_COLUMNS = list(LEDGER_TYPES)
HISTORY_COLUMNS = ["company_id", "brand", "gas_type", "size", "unit", "commune_id", "region",
                   "price", "valid_date"]


def flatten_gas_feed(feed: DataFrame) -> DataFrame:
    """One row per offer (company, commune, size) of each fetch; the price is
    effective the day before the fetch. ``offer_index`` counts from 0."""
    return (feed.select("feed_row_id", "company_id", "company_name", "brand",
                        F.date_sub(F.to_date("fetched_at"), 1).alias("valid_date"),
                        F.posexplode("offers").alias("offer_index", "o"))
            .select("feed_row_id", F.col("offer_index").cast("int").alias("offer_index"),
                    "company_id", "company_name", "brand",
                    F.col("o.tipo_gas").alias("gas_type"), F.col("o.tamano").alias("size"),
                    F.col("o.medida").alias("unit"), F.col("o.precio").alias("price"),
                    F.col("o.id_comuna").alias("commune_id"), F.col("o.nombre_comuna").alias("commune"),
                    F.col("o.id_region").alias("region_id"), F.col("o.nombre_region").alias("region"),
                    "valid_date"))


def clean_region(c):
    """Region label: trimmed, mis-decoded letters repaired, accents removed, case kept."""
    return C.strip_accents(C.repair_misdecoded(F.trim(C.col_of(c))))


def region_key(c):
    """Region matching key: also case-folded."""
    return F.lower(clean_region(c))


def cylinder_model(size, unit):
    """'15 KG' from size 15 and unit 'kg '."""
    return F.concat_ws(" ", C.col_of(size).cast("string"), F.upper(F.trim(C.col_of(unit))))


def normalize_gas_quotes(flat: DataFrame) -> DataFrame:
    """Liquefied-gas offers of compared sizes, with clean brand, model, region and week."""
    keep = ((F.lower(F.trim("gas_type")) != config.GAS_EXCLUDED_TYPE)
            & (F.col("size") != config.GAS_EXCLUDED_SIZE))
    return (flat.filter(keep)
            .select("feed_row_id", "offer_index",
                    F.upper(F.trim("brand")).alias("brand"),
                    cylinder_model("size", "unit").alias("model"),
                    clean_region("region").alias("region"),
                    "commune_id", "price", "valid_date",
                    C.monday("valid_date").alias("week")))


def gas_weekly_benchmark(quotes: DataFrame) -> DataFrame:
    """Mean price and distinct communes per brand, model, region and week."""
    return (quotes.groupBy("brand", "model", "region", "week")
            .agg(F.avg("price").alias("mean_price"),
                 F.countDistinct("commune_id").alias("n_sources")))


def catalogue_products(catalogue: DataFrame) -> DataFrame:
    """Gas agreement products whose region (``measure``) is given."""
    return (catalogue.filter(F.col("measure").isNotNull() & (F.trim("measure") != ""))
            .select("product_id", "type_id", F.col("name").alias("brand"), "model",
                    F.trim("measure").alias("region")))


def gas_kind(c="type_id"):
    kind = F.lit(None).cast("string")
    expr = None
    for type_id, label in config.GAS_KIND_BY_TYPE.items():
        expr = (F.when(C.col_of(c) == type_id, label) if expr is None
                else expr.when(C.col_of(c) == type_id, label))
    return expr.when(C.col_of(c).isNotNull(), config.GAS_OTHER_KIND).otherwise(kind)


def gas_lines(lines: DataFrame, agreement: int = config.GAS_AGREEMENT_ID) -> DataFrame:
    return lines.filter(F.col("agreement_id") == agreement)


def gas_line_attributes(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Gas order lines with their catalogue product's kind, brand, model and region."""
    products = catalogue_products(catalogue)
    return (gas_lines(lines).join(products, "product_id", "left")
            .select("item_id", "product_id", gas_kind("type_id").alias("kind"), "brand", "model",
                    "region"))


def gas_line_savings(df: DataFrame, discount: float = 0.0, vat: float = config.VAT_FACTOR) -> DataFrame:
    """Saving rate and amount with VAT, against the benchmark less ``discount``."""
    b = F.col("benchmark") - F.lit(discount)
    paid = F.col("unit_net") * F.lit(vat)
    return (df.withColumn("unit_price", paid)
            .withColumn("saving_rate", F.lit(1.0) - F.try_divide(paid, b))
            .withColumn("saving_amount", (b - paid) * F.col("quantity")))


def priced_gas_lines(lines: DataFrame, catalogue: DataFrame, benchmark: DataFrame,
                     discount: float = 0.0, keep: Iterable[str] = ()) -> DataFrame:
    """Cylinder lines of the gas agreement, with all their columns, priced at the week's
    regional benchmark.

    Regions match after trimming, case folding and accent removal. Identical lines
    of one order stay separate. ``keep`` names benchmark columns to carry along
    (such as where a projected price came from).
    """
    products = catalogue_products(catalogue).filter(F.col("type_id") == 1)
    priced_lines = (gas_lines(lines).join(products, "product_id", "inner")
                    .withColumn("week", C.monday("order_date"))
                    .withColumn("rkey", region_key("region")))
    # Spellings of one region are one market: without this they would repeat the line.
    bench = (benchmark.groupBy("brand", "model", region_key("region").alias("rkey"), "week")
             .agg(F.avg("mean_price").alias("benchmark"), *(F.min(c).alias(c) for c in keep)))
    joined = priced_lines.join(bench, ["brand", "model", "rkey", "week"], "left")
    return gas_line_savings(joined, discount)


def gas_ledger(lines: DataFrame, catalogue: DataFrame, benchmark: DataFrame,
               discount: float = 0.0, keep: Iterable[str] = ()) -> DataFrame:
    """The gas savings ledger: ``priced_gas_lines`` in the ledger's columns."""
    return priced_gas_lines(lines, catalogue, benchmark, discount, keep).select(*LEDGER_COLUMNS, *keep)


def gas_savings_by_size(ledger: DataFrame) -> DataFrame:
    """Per region and cylinder size: spend-weighted rate, saving, spend, mean paid
    and mean market price, over lines with a benchmark."""
    amount = F.col("unit_net") * F.col("quantity")
    return (ledger.filter(F.col("benchmark").isNotNull()).withColumn("amount", amount)
            .groupBy("region", "model")
            .agg(F.try_divide(F.sum(F.col("saving_rate") * F.col("amount")), F.sum("amount")).alias("rate"),
                 F.sum("saving_amount").alias("saving"),
                 F.sum("amount").alias("spend"),
                 F.avg("unit_price").alias("mean_paid"),
                 F.avg("benchmark").alias("mean_market"),
                 F.count(F.lit(1)).alias("lines")))


def _join_groups(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Inner join on group columns in which null is a group of its own."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in by})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    return left.join(right, same, "inner").drop(*(f"_{c}" for c in by))


def price_box_stats(quotes: DataFrame, by=("region", "model"), value: str = "price") -> DataFrame:
    """Quartiles (exact, linear interpolation), 1.5 x IQR whiskers and outlier count.

    Prices are first counted per distinct value (partial aggregation before the
    shuffle); the quartiles come from a distributed sort of the (value, count)
    pairs (``exact_quantiles``), so no group is held by one task.
    """
    by = list(by)
    counted = quotes.groupBy(*by, value).agg(F.count(F.lit(1)).alias("freq"))
    sizes = counted.groupBy(*by).agg(F.sum("freq").alias("n"))
    q = _join_groups(exact_quantiles(counted, by, value, "freq", [0.25, 0.5, 0.75]), sizes, by)
    q = (q.select(*by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                  F.col("q")[2].alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lo_fence", F.col("q1") - F.lit(1.5) * F.col("iqr"))
         .withColumn("hi_fence", F.col("q3") + F.lit(1.5) * F.col("iqr")))
    v = F.col(value)
    whiskers = (_join_groups(counted, q, by)
                .groupBy(*by)
                .agg(F.min(F.when(v >= F.col("lo_fence"), v)).cast("double").alias("lower_whisker"),
                     F.max(F.when(v <= F.col("hi_fence"), v)).cast("double").alias("upper_whisker"),
                     F.sum(F.when((v < F.col("lo_fence")) | (v > F.col("hi_fence")), F.col("freq"))
                           .otherwise(0)).alias("outliers")))
    return (_join_groups(q, whiskers, by)
            .select(*by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers")))


def new_gas_rows(flat: DataFrame, month: str | None = None) -> DataFrame:
    """Offers of a month's dump whose (company, commune, size, gas type) was not in the
    month before. The month defaults to the last month with data."""
    if month is None:
        current = flat.select(C.month_start(F.max("valid_date"))).scalar()
    else:
        current = C.month_start(F.lit(month).cast("date"))
    rows = flat.withColumn("m", C.month_start("valid_date"))
    key = ["company_id", "commune_id", "size", "gas_type"]
    cur = rows.filter(F.col("m") == current).alias("c")
    prev = rows.filter(F.col("m") == F.add_months(current, -1)).select(*key).distinct().alias("p")
    cond = None
    for k in key:
        term = F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}"))
        cond = term if cond is None else cond & term
    return (cur.join(prev, cond, "left_anti")
            .select("company_id", "commune_id", "size", "gas_type", "price", "valid_date")
            .distinct())


def gas_history_rows(flat: DataFrame) -> DataFrame:
    """Flattened offers in the gas history layout, text trimmed, one row per offer."""
    return (flat.select(F.trim("company_id").alias("company_id"), F.trim("brand").alias("brand"),
                        F.trim("gas_type").alias("gas_type"), "size",
                        F.trim("unit").alias("unit"), F.trim("commune_id").alias("commune_id"),
                        F.trim("region").alias("region"), "price", "valid_date")
            .distinct())


def rows_not_in(rows: DataFrame, existing: DataFrame, columns=HISTORY_COLUMNS) -> DataFrame:
    """Rows with no equal row (NULL equals NULL) in ``existing``."""
    r = rows.alias("r")
    e = existing.select(*columns).distinct().alias("e")
    cond = None
    for c in columns:
        term = F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}"))
        cond = term if cond is None else cond & term
    return r.join(e, cond, "left_anti")


def normalize_gas_sheets(sheets: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Manually downloaded price sheets (all text) to quotes.

    Prices lose '$' and '.', sizes read '15 KG', spreadsheet error cells become the
    column's default, 2 kg cylinders are dropped and repeated rows collapse.
    Expected columns: distributor, size, commune, region, price, updated.
    """
    defaults = defaults or {}
    def cell(c):
        raw = F.trim(F.col(c))
        is_error = raw.startswith("#")
        default = defaults.get(c)
        return F.when(is_error, F.lit(default)).otherwise(raw)
    size_text = F.upper(F.regexp_replace(cell("size"), r"(?i)\s*kg\s*$", ""))
    size = F.trim(size_text).try_cast("int")
    price = F.regexp_replace(cell("price"), r"[$.\s]", "").try_cast("int")
    out = sheets.select(F.upper(cell("distributor")).alias("brand"),
                        size.alias("size"),
                        F.concat_ws(" ", size.cast("string"), F.lit("KG")).alias("model"),
                        cell("commune").alias("commune"),
                        clean_region(cell("region")).alias("region"),
                        price.alias("price"),
                        C.parse_date_text(cell("updated"), ("dd-MM-yyyy", "d/M/yyyy", "yyyy-MM-dd"))
                        .alias("valid_date"))
    return out.filter(~F.coalesce(F.col("size") == config.GAS_EXCLUDED_SIZE, F.lit(False))).distinct()

"""Purchase orders: eligible framework lines, currency conversion and scope rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions import columns as C

LINE_COLUMNS = [
    "item_id", "order_id", "order_code", "order_date", "tender_id", "agreement_id",
    "product_id", "buyer", "seller", "currency", "quantity", "amount_clp", "unit_net",
]


def normalized_currency(c="currency"):
    return F.upper(F.trim(C.col_of(c)))


def eligible_headers(headers: DataFrame,
                     justify_type: int = config.FRAMEWORK_JUSTIFY_TYPE,
                     integrated: int = config.INTEGRATED_FLAG,
                     statuses: Iterable[int] = config.ACCEPTED_BUYER_STATUS,
                     start=None, end=None) -> DataFrame:
    """Accepted, integrated framework orders with a send date, optionally in [start, end].

    The date range is compared on the raw timestamp, so it reaches the Parquet scan.
    """
    cond = ((F.col("justify_type") == justify_type) & (F.col("is_integrated") == integrated)
            & F.col("buyer_status").isin(list(statuses)) & F.col("sent_at").isNotNull())
    if start is not None:
        cond = cond & (F.col("sent_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("sent_at") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    return headers.filter(cond)


def clean_rates(rates: DataFrame) -> DataFrame:
    """Dated exchange rates, one row per (currency, date_from, date_to, value)."""
    return (rates.select(normalized_currency("currency").alias("currency"),
                         "date_from", "date_to", "value").distinct())


def resolve_rates_asof(keys: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate in force for each (currency, order_date) key.

    Among the currency's rates with ``date_to <= order_date``, the one with the
    greatest ``date_from`` wins, then the greater ``date_to``, then the greater value;
    no such rate gives NULL. Rates and keys are merged into one date-ordered stream
    per currency and a running maximum carries the best rate forward, so the work is
    one sort of (rates + distinct keys) rather than a range join.
    """
    r = clean_rates(rates).select(
        "currency", F.col("date_to").alias("at"), F.lit(0).alias("kind"),
        F.struct("date_from", "date_to", "value").alias("rate_row"),
        F.lit(None).cast("date").alias("order_date"))
    k = keys.select(
        "currency", F.col("order_date").alias("at"), F.lit(1).alias("kind"),
        F.lit(None).cast("struct<date_from:date,date_to:date,value:double>").alias("rate_row"),
        "order_date")
    w = (Window.partitionBy("currency").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = r.unionByName(k).withColumn("best", F.max("rate_row").over(w))
    return (merged.filter(F.col("kind") == 1)
            .select("currency", "order_date", F.col("best.value").alias("rate"),
                    F.col("best.date_from").alias("rate_from")))


def currency_asof_keys(headers: DataFrame) -> DataFrame:
    """Distinct non-peso (currency, order_date) of dated orders."""
    return (headers.filter(F.col("sent_at").isNotNull())
            .select(normalized_currency("currency").alias("currency"),
                    F.to_date("sent_at").alias("order_date"))
            .filter(F.col("currency") != config.LOCAL_CURRENCY)
            .distinct())


def convert_currency_asof(headers: DataFrame, rates: DataFrame) -> DataFrame:
    return resolve_rates_asof(currency_asof_keys(headers), rates)


def build_order_lines(headers: DataFrame, items: DataFrame, orgs: DataFrame | None) -> DataFrame:
    """Header-item lines with buyer and seller names and the product id of the text.

    Buyer and seller names are trimmed and upper-cased; an unknown organisation
    gives NULL. Without ``orgs`` the names are left out (and so are those joins).
    Lines are never merged. The product id is read before the join, so that the
    description is moved only for callers that keep it.
    """
    h = headers.select("order_id", "order_code", F.to_date("sent_at").alias("order_date"),
                       normalized_currency("currency").alias("currency"),
                       "buyer_org", "seller_org")
    i = items.select("item_id", "order_id", "tender_id", "agreement_id", "description",
                     "quantity", "total_amount", C.product_id_from_text("description").alias("product_id"))
    lines = i.join(h, "order_id", "inner")
    if orgs is not None:
        buyers = orgs.select(F.col("org_code").alias("buyer_org"),
                             F.upper(F.trim("legal_name")).alias("buyer"))
        sellers = orgs.select(F.col("org_code").alias("seller_org"),
                              F.upper(F.trim("legal_name")).alias("seller"))
        lines = lines.join(buyers, "buyer_org", "left").join(sellers, "seller_org", "left")
    return lines


def price_in_pesos(lines: DataFrame, rates: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Line amount in pesos at the as-of rate, and the net unit price.

    ``keys`` are the (currency, order_date) pairs to resolve; pass them from the
    headers so the lines are not computed twice. Their rates are broadcast: one row per
    foreign currency and day stays small however many lines there are.
    """
    if keys is None:
        keys = (lines.filter(F.col("currency") != config.LOCAL_CURRENCY)
                .select("currency", "order_date").distinct())
    resolved = resolve_rates_asof(keys, rates)
    joined = lines.join(F.broadcast(resolved), ["currency", "order_date"], "left")
    amount = F.when(F.col("currency") == config.LOCAL_CURRENCY,
                    F.col("total_amount").cast("double")) \
        .otherwise(F.col("total_amount").cast("double") * F.col("rate"))
    return (joined.withColumn("amount_clp", amount)
            .withColumn("unit_net", F.try_divide(F.col("amount_clp"), F.col("quantity"))))


def eligible_order_lines(headers: DataFrame, items: DataFrame, orgs: DataFrame | None,
                         rates: DataFrame, carry: Iterable[str] = (), **header_rules) -> DataFrame:
    """Framework lines of accepted orders, priced in pesos, one row per item.

    Without ``orgs`` the buyer and seller names are left out, and so are the two
    organisation joins: jobs that never show names skip shuffling the lines by
    buyer and by seller, whose largest values hold a big share of the orders.
    ``carry`` names further columns of the joined lines to keep (``description``).
    """
    accepted = eligible_headers(headers, **header_rules)
    lines = build_order_lines(accepted, items, orgs)
    columns = LINE_COLUMNS if orgs is not None else [c for c in LINE_COLUMNS
                                                      if c not in ("buyer", "seller")]
    return price_in_pesos(lines, rates, currency_asof_keys(accepted)).select(*columns, *carry)


def exclude_products(lines: DataFrame, ids: Iterable[int] = ()) -> DataFrame:
    """Drop listed service products; lines with an unknown product id stay."""
    ids = list(ids)
    if not ids:
        return lines
    return lines.filter(F.col("product_id").isNull() | ~F.col("product_id").isin(ids))


def filter_regional_scope(lines: DataFrame, rules: DataFrame,
                          name_col: str = "item_name") -> DataFrame:
    """Lines whose product name places them in the monitored region.

    ``rules`` has one row per tender: ``tender_id``, ``must_contain`` (a token the name
    must have, or NULL when any name passes) and ``must_lack`` (a token it must not
    have, or NULL). Tenders without a rule fail.
    """
    name = F.upper(F.col(name_col))
    r = rules.select("tender_id", F.upper("must_contain").alias("must_contain"),
                     F.upper("must_lack").alias("must_lack"))
    joined = lines.join(r, "tender_id", "inner")
    keep = ((F.col("must_contain").isNull() | F.coalesce(name.contains(F.col("must_contain")), F.lit(False)))
            & (F.col("must_lack").isNull() | ~F.coalesce(name.contains(F.col("must_lack")), F.lit(True))))
    return joined.filter(keep).drop("must_contain", "must_lack")


def union_order_lines(converted: DataFrame, local: DataFrame) -> DataFrame:
    """Distinct union of currency-converted and peso lines (identical lines collapse)."""
    return converted.unionByName(local).distinct()


def assign_report_week(headers: DataFrame) -> DataFrame:
    """Report date, week and month of each dated order.

    The week is Monday to Sunday, cut at the month end; the report date is the
    Sunday before the week's Monday (a run on Monday 2024-08-05 reports 2024-08-04).
    """
    d = F.to_date("sent_at")
    return (headers.filter(F.col("sent_at").isNotNull())
            .select("order_id", d.alias("order_date"))
            .withColumn("week_start", C.monday("order_date"))
            .withColumn("week_end", F.least(F.date_add("week_start", 6), F.last_day("order_date")))
            .withColumn("report_date", F.date_sub("week_start", 1))
            .withColumn("month", C.month_start("order_date"))
            .select("order_id", "order_date", "week_start", "week_end", "report_date", "month"))


def spend_by_tender(lines: DataFrame, excluded: Iterable[str] = ()) -> DataFrame:
    """Framework spend and line count per month and tender (NULL tender kept)."""
    excluded = list(excluded)
    if excluded:
        lines = lines.filter(F.col("tender_id").isNull() | ~F.col("tender_id").isin(excluded))
    return (lines.groupBy(C.month_start("order_date").alias("month"), "tender_id")
            .agg(F.sum("amount_clp").alias("spend"), F.count(F.lit(1)).alias("lines")))

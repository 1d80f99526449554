"""Fuel savings: supplier card statements priced against station list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions import columns as C
from pricewatch.operators import history as H
from pricewatch.operators.sequence import sequential_ids

NORMALIZED_COLUMNS = ["source_file", "supplier", "station_ref", "fuel", "litres", "amount",
                      "txn_date", "tax_id"]
LEDGER_COLUMNS = ["source_file", "supplier", "station_ref", "station_id", "fuel", "txn_date",
                  "month", "litres", "amount", "paid", "list_price", "saving_amount",
                  "saving_rate", "priced"]
LINE_ORDER = ["month", "txn_date", "station_id", "fuel", "litres", "amount", "source_file",
              "station_ref"]

SUPPLIER_A_DATES = ("yyyy-MM-dd", "yyyyMMdd")
SUPPLIER_B_DATES = ("d/M/yyyy", "dd-MM-yyyy")


def lookup(mapping: dict, key, default=None):
    """Literal map lookup; a miss gives ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, key)
    return found if default is None else F.coalesce(found, F.lit(default))


def is_supplier(code: str):
    return F.col("supplier") == code


def statement_amount(c: str = "amount_text"):
    """Amount text as a number: supplier B writes '.' thousands and ',' decimals."""
    return F.when(is_supplier("B"), C.local_number(c)).otherwise(C.plain_number(c))


def clean_numeric_text(statements: DataFrame) -> DataFrame:
    """Statement amounts and volumes read from their text."""
    return statements.select("source_file", "supplier", "station_ref",
                             "amount_text", statement_amount("amount_text").alias("amount"),
                             "volume_text", statement_amount("volume_text").alias("volume"))


def parse_statement_dates(statements: DataFrame) -> DataFrame:
    """Each distinct date text with the date of the first layout that fits."""
    return (statements.select("txn_date_text").distinct()
            .withColumn("txn_date", C.parse_date_text("txn_date_text")))


def normalize_tax_ids(statements: DataFrame) -> DataFrame:
    """Each distinct tax id in the dotted form without check digit."""
    return (statements.select("tax_id").filter(F.col("tax_id").isNotNull()).distinct()
            .withColumn("tax_id_norm", C.dotted_tax_id("tax_id")))


def normalize_fuel_statements(statements: DataFrame) -> DataFrame:
    """Both suppliers' statements in one typed layout.

    Supplier A gives product codes, a gross amount and a per-litre discount (paid =
    gross - discount * litres); supplier B gives product names and the net amount in
    local number format, and its kerosene lines are dropped. Unknown products become
    'OTHER'. Unparseable numbers and dates give NULL; repeated rows stay.
    """
    a_litres = C.plain_number("volume_text")
    a_amount = C.plain_number("amount_text") - F.coalesce(C.plain_number("discount_text"), F.lit(0.0)) * a_litres
    b_litres = C.local_number("volume_text")
    b_amount = C.local_number("amount_text")
    a_fuel = lookup(config.SUPPLIER_A_FUEL_CODES, F.trim("product"), config.OTHER_FUEL)
    b_fuel = lookup(config.SUPPLIER_B_FUEL_NAMES, F.rtrim("product"), config.OTHER_FUEL)
    is_b = is_supplier("B")
    kerosene = is_b & (F.trim("product") == config.SUPPLIER_B_DROPPED_PRODUCT)
    return (statements.filter(~F.coalesce(kerosene, F.lit(False)))
            .select("source_file", "supplier", "station_ref",
                    F.when(is_b, b_fuel).otherwise(a_fuel).alias("fuel"),
                    F.when(is_b, b_litres).otherwise(a_litres).alias("litres"),
                    F.when(is_b, b_amount).otherwise(a_amount).alias("amount"),
                    F.when(is_b, C.parse_date_text("txn_date_text", SUPPLIER_B_DATES))
                    .otherwise(C.parse_date_text("txn_date_text", SUPPLIER_A_DATES)).alias("txn_date"),
                    C.dotted_tax_id("tax_id").alias("tax_id")))


def union_fuel_statements(statements: list[DataFrame], month: str | None = None) -> DataFrame:
    """Bag union of normalized statements with a positive amount, in ``month`` if given."""
    out = statements[0]
    for df in statements[1:]:
        out = out.unionByName(df)
    out = out.filter(F.col("amount") > 0)
    if month is not None:
        out = out.filter(C.month_start("txn_date") == C.month_start(F.lit(month).cast("date")))
    return out


def crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    """Distinct supplier station id to regulator station id pairs."""
    return crosswalk.select("supplier_station_id", "station_id").distinct()


def station_match_coverage(normalized: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per month: lines and spend, with a station reference, and mapped to a
    regulator station (a line counts once however many stations it maps to)."""
    refs = (crosswalk.select(F.col("supplier_station_id").alias("station_ref")).distinct()
            .withColumn("mapped", F.lit(True)))
    lines = normalized.filter(F.col("amount") > 0).join(refs, "station_ref", "left")
    mapped = F.coalesce(F.col("mapped"), F.lit(False))
    out = lines.groupBy(C.month_start("txn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("station_ref").alias("lines_with_ref"),
        F.count(F.when(mapped, F.lit(1))).alias("mapped_lines"),
        F.sum("amount").alias("spend"),
        F.sum(F.when(mapped, F.col("amount"))).alias("mapped_spend"))
    return out.withColumn("mapped_share", F.try_divide(F.col("mapped_spend"), F.col("spend")))


def panel_fuel(c="fuel"):
    """Statement fuel code as the station feed writes it (diesel '99' is 'DI')."""
    return F.when(C.col_of(c) == config.DIESEL_CODE, F.lit(config.FEED_DIESEL_KEY)).otherwise(C.col_of(c))


def fuel_line_savings(df: DataFrame) -> DataFrame:
    """Paid price per litre, half-even rounded unit discount, saving and rate.

    No VAT applies to fuel; the rate is rounded half-even to three places.
    """
    paid = F.try_divide(F.col("amount"), F.col("litres"))
    return (df.withColumn("paid", paid)
            .withColumn("discount", F.bround(F.col("list_price") - F.col("paid"), 0))
            .withColumn("saving_amount", F.col("discount") * F.col("litres"))
            .withColumn("saving_rate",
                        F.bround(F.lit(1.0) - F.try_divide(F.col("paid"), F.col("list_price")), 3))
            .withColumn("kind", F.when(F.col("fuel") == config.DIESEL_CODE, "diesel").otherwise("petrol")))


def matched_purchases(statements: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Fuel purchases with litres and amount, each paired with the regulator
    station(s) of its supplier station, and the fuel as the station feed keys it.

    Identical statement rows collapse first; a supplier station mapped to two
    regulator stations gives two rows.
    """
    normalized = normalize_fuel_statements(statements.distinct())
    lines = normalized.filter((F.col("fuel") != config.OTHER_FUEL) & (F.col("litres") > 0)
                              & (F.col("amount") > 0))
    pairs = crosswalk_pairs(crosswalk).withColumnRenamed("supplier_station_id", "station_ref")
    return lines.join(pairs, "station_ref", "inner").withColumn("feed_fuel", panel_fuel("fuel"))


def purchase_keys(matched: DataFrame) -> DataFrame:
    """Distinct (station_id, fuel, day) of dated purchases, fuel as the feed keys it."""
    return (matched.select("station_id", F.col("feed_fuel").alias("fuel"),
                           F.col("txn_date").alias("day"))
            .filter(F.col("day").isNotNull()).distinct())


def fuel_ledger(statements: DataFrame, crosswalk: DataFrame, history: DataFrame,
                band=config.PAID_PRICE_BAND) -> DataFrame:
    """Card purchases matched to their station and priced at the day's list price.

    Identical statement rows collapse first. A supplier station mapped to two
    regulator stations gives two lines. ``priced`` lines have a list price and a paid
    price in the inclusive band.
    """
    matched = matched_purchases(statements, crosswalk)
    prices = H.price_asof(purchase_keys(matched), history).select(
        "station_id", F.col("fuel").alias("feed_fuel"), F.col("day").alias("txn_date"),
        F.col("price").alias("list_price"))
    priced = fuel_line_savings(matched.join(prices, ["station_id", "feed_fuel", "txn_date"], "left"))
    return (priced.withColumn("month", C.month_start("txn_date"))
            .withColumn("priced", F.coalesce(F.col("list_price").isNotNull()
                                             & F.col("paid").between(band[0], band[1]), F.lit(False))))


def fuel_line_ids(ledger: DataFrame) -> DataFrame:
    """Sequential line numbers 1..n over the ledger in a fixed row order."""
    return sequential_ids(ledger, LINE_ORDER, "line_no")

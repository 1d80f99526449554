"""Goods savings: Pareto ranking, line pricing against benchmarks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions import columns as C
from pricewatch.operators.sequence import running_sums
from pricewatch.session import materialize

LEDGER_COLUMNS = [
    "item_id", "order_id", "order_date", "agreement_id", "product_id", "quantity",
    "amount_clp", "unit_net", "benchmark", "n_sources", "unit_price", "saving_rate",
    "saving_amount", "in_band", "is_top80",
]


def trailing_product_spend(lines: DataFrame, months: int = config.PARETO_MONTHS) -> DataFrame:
    """Spend per (period, agreement, product) over the months before each period.

    Periods are the month starts that have a line. A period P covers order dates
    from P minus ``months`` months through P, both inclusive. Lines are first summed
    per agreement, product and month (and whether they fall on the 1st), then each
    sum is spread to the at most ``months + 1`` periods it belongs to.
    """
    periods = lines.select(C.month_start("order_date").alias("period")).distinct()
    base = (lines.filter(F.col("agreement_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("agreement_id", "product_id",
                     C.month_start("order_date").alias("m"),
                     (F.dayofmonth("order_date") == 1).alias("on_first"))
            .agg(F.sum("amount_clp").alias("amount")))
    offsets = F.sequence(F.when(F.col("on_first"), 0).otherwise(1), F.lit(months))
    spread = base.withColumn("k", F.explode(offsets)).withColumn("period", F.add_months("m", F.col("k")))
    return (spread.join(periods, "period", "left_semi")
            .groupBy("period", "agreement_id", "product_id")
            .agg(F.sum("amount").alias("spend"))
            .filter(F.col("spend").isNotNull()))


def pareto_flag(spend: DataFrame, share: float = config.PARETO_SHARE,
                by=("period", "agreement_id")) -> DataFrame:
    """Flag the products that make up the top ``share`` of each group's spend.

    ``cum_spend`` sums every product with spend greater or equal (tied spends share
    one total); a product is in when ``cum / total <= share`` or its
    predecessors' sum ``cum - spend`` is still within ``share * total``. The spend is
    written once: both the totals and the join back to them read it.
    """
    spend = materialize(spend, "product-spend")
    totals = running_sums(spend, list(by), "spend")
    out = spend.join(totals, [*by, "spend"]).select(*spend.columns, "cum_spend", "total_spend")
    inside = ((F.try_divide(F.col("cum_spend"), F.col("total_spend")) <= share)
              | ((F.col("cum_spend") - F.col("spend")) <= F.lit(share) * F.col("total_spend")))
    return out.withColumn("is_top80", F.when(F.coalesce(inside, F.lit(False)), 1).otherwise(0))


def top80_product_flags(lines: DataFrame, months: int = config.PARETO_MONTHS,
                        share: float = config.PARETO_SHARE) -> DataFrame:
    return pareto_flag(trailing_product_spend(lines, months), share).select(
        "period", "agreement_id", "product_id", "spend", "cum_spend", "total_spend", "is_top80")


def attach_benchmark(lines: DataFrame, benchmarks: DataFrame, food: DataFrame) -> DataFrame:
    """Add the product's benchmark of the report ending the line's order week.

    Unmatched lines stay (they count in coverage). ``benchmarks`` has one row per
    (report_date, product_code), so the join never duplicates a line.
    """
    b = benchmarks.select(F.col("report_date").alias("bench_date"),
                          F.col("product_code").alias("product_id"), "benchmark", "n_sources")
    f = food.select(F.col("product_code").alias("product_id"), "is_food")
    return (lines.withColumn("bench_date", C.sunday_ending_week("order_date"))
            .join(b, ["bench_date", "product_id"], "left")
            .join(f, "product_id", "left")
            .withColumn("is_food", F.coalesce(F.col("is_food"), F.lit(False)))
            .drop("bench_date"))


def goods_line_savings(df: DataFrame, vat: float = config.VAT_FACTOR) -> DataFrame:
    """Unit price with VAT (food is exempt), saving rate and saving amount.

    No benchmark gives NULL unit price, rate and amount.
    """
    has_bench = F.col("benchmark").isNotNull()
    unit_price = (F.when(has_bench & F.col("is_food"), F.col("unit_net"))
                  .when(has_bench & ~F.col("is_food"), F.col("unit_net") * F.lit(vat)))
    gap = F.col("benchmark") - F.col("unit_price")
    return (df.withColumn("unit_price", unit_price)
            .withColumn("saving_rate", F.try_divide(gap, F.col("benchmark")))
            .withColumn("saving_amount", gap * F.col("quantity")))


def rate_in_band(lo: float, hi: float, inclusive: bool = False, c: str = "saving_rate"):
    r = F.col(c)
    cond = r.between(lo, hi) if inclusive else (r > lo) & (r < hi)
    return F.coalesce(cond, F.lit(False))


def filter_band(df: DataFrame, lo: float = config.WEEKLY_RATE_BAND[0],
                hi: float = config.WEEKLY_RATE_BAND[1], inclusive: bool = False,
                c: str = "saving_rate") -> DataFrame:
    """Lines whose rate lies in the band; NULL rates fail."""
    return df.filter(rate_in_band(lo, hi, inclusive, c))


def attach_top80(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Pareto flag of the line's agreement, product and order month; NULL if unranked.

    Flags are reduced to one per key with ``max`` so the join never duplicates lines.
    """
    f = (flags.groupBy("period", "agreement_id", "product_id")
         .agg(F.max("is_top80").alias("is_top80")))
    return (lines.withColumn("period", C.month_start("order_date"))
            .join(f, ["period", "agreement_id", "product_id"], "left")
            .drop("period"))


def goods_ledger(lines: DataFrame, benchmarks: DataFrame, food: DataFrame,
                 flags: DataFrame, band=config.WEEKLY_RATE_BAND,
                 vat: float = config.VAT_FACTOR) -> DataFrame:
    """Goods lines priced against their week's benchmark, with band and Pareto flags."""
    priced = goods_line_savings(attach_benchmark(lines, benchmarks, food), vat)
    banded = priced.withColumn("in_band", rate_in_band(band[0], band[1]))
    return attach_top80(banded, flags).select(*LEDGER_COLUMNS)


def weekly_savings_summary(ledger: DataFrame) -> DataFrame:
    """Per order week and agreement: in-band savings and coverage of all spend."""
    inb = F.col("in_band")
    amt = F.col("amount_clp")
    out = (ledger.groupBy(C.monday("order_date").alias("week"), "agreement_id")
           .agg(F.sum(F.when(inb, amt)).alias("monitored"),
                F.sum(amt).alias("transacted"),
                F.sum(F.when(inb, F.col("saving_amount"))).alias("saving"),
                F.sum(F.when(inb, F.col("saving_rate") * amt)).alias("rate_num"),
                F.sum(F.when(inb & F.col("saving_rate").isNotNull(), amt)).alias("rate_den"),
                F.countDistinct(F.when(inb, F.col("product_id"))).alias("products"),
                F.count(F.when(inb, F.lit(1))).alias("in_band_lines")))
    return (out.filter(F.col("in_band_lines") > 0)
            .select("week", "agreement_id", "monitored", "transacted",
                    F.try_divide(F.col("monitored"), F.col("transacted")).alias("coverage"),
                    "saving", F.try_divide(F.col("rate_num"), F.col("rate_den")).alias("rate"),
                    "products"))


def product_price_review(ledger: DataFrame, condition) -> DataFrame:
    """Per agreement and product over the lines meeting ``condition``: price range,
    mean benchmark, spend-weighted saving rate and spend."""
    rate_num, rate_den = C.wmean_parts("saving_rate", "amount_clp")
    return (ledger.filter(condition)
            .groupBy("agreement_id", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price"),
                 F.avg("benchmark").alias("mean_benchmark"),
                 F.try_divide(rate_num, rate_den).alias("rate"),
                 F.sum("amount_clp").alias("amount")))


def overpriced_products(ledger: DataFrame) -> DataFrame:
    """Products bought above the market benchmark (rate < 0), before any band."""
    return product_price_review(ledger, F.col("saving_rate") < 0)


def suspicious_savings(ledger: DataFrame, limit: float = config.SUSPICIOUS_RATE) -> DataFrame:
    """Products whose saving rate is above ``limit`` (strict): too good to be true."""
    return product_price_review(ledger, F.col("saving_rate") > limit)


def overpriced_product_quotes(clean: DataFrame, overpriced: DataFrame) -> DataFrame:
    """Clean quotes behind each overpriced product's benchmark, each quote once."""
    ids = overpriced.select(F.col("product_id").alias("product_code")).distinct()
    return clean.join(ids, "product_code", "left_semi")


def unmonitored_products(ledger: DataFrame) -> DataFrame:
    """Distinct products and lines per agreement, benchmark presence and Pareto flag."""
    return (ledger.groupBy("agreement_id",
                           F.col("benchmark").isNotNull().alias("has_benchmark"), "is_top80")
            .agg(F.countDistinct("product_id").alias("products"),
                 F.count(F.lit(1)).alias("lines")))

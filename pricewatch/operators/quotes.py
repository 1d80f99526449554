"""Web-shop price quotes: scan, clean, profile and turn into product benchmarks.

Quotes arrive as weekly capture files stacked into one table with a ``source_file``
column. Cleaning runs in a fixed order (exact duplicates, repeat captures, invalid
prices, outlier products); every removed row is tagged with the stage that removed
it, so the clean table, the review list and the funnel counts come from one plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions import columns as C
from pricewatch.session import materialize

QUOTE_COLUMNS = [
    "product_code", "store_id", "category", "captured_at", "store_name", "product_url",
    "product_name", "price", "agreement_price", "ranking", "alt_product", "source_file",
]
CAPTURE_KEY = ["report_date", "product_code", "store_id", "product_url"]
PRODUCT_WEEK = ["report_date", "product_code"]
STAGES = ["duplicates", "repeat_captures", "invalid", "outliers", "kept"]

LOCK_FILE_PREFIX = "~$"


def null_safe_on(left: DataFrame, right: DataFrame, keys: Iterable[str]):
    """Join condition that matches NULL keys with NULL keys."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def report_date_from_file(c="source_file"):
    """The dd-MM-yyyy report date written in a capture file name."""
    text = F.regexp_extract(C.col_of(c), r"(\d{2}-\d{2}-\d{4})", 1)
    return F.try_to_date(text, "dd-MM-yyyy")


def scan_quote_files(quotes: DataFrame) -> DataFrame:
    """Drop office lock files ('~$...') and tag rows with their file's report date."""
    return (quotes
            .filter(~F.col("source_file").startswith(LOCK_FILE_PREFIX))
            .withColumn("report_date", report_date_from_file("source_file")))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal, text is compared as it is."""
    return df.distinct()


def keep_one_capture(scanned: DataFrame, keep: str = "first") -> DataFrame:
    """One capture per (report_date, product, shop, link); NULL keys form a group.

    Written as an aggregation (partial aggregation before the shuffle) rather than
    a window, so a product with many captures never sorts in one task.
    """
    if keep == "first":
        pick = F.min(F.struct(F.col("captured_at"), F.col("price").isNull().alias("p_null"),
                              F.col("price").alias("p")))
        price = F.col("pick.p")
    elif keep == "last":
        pick = F.max(F.struct(F.col("captured_at"), F.col("price").isNotNull().alias("p_set"),
                              (-F.col("price")).alias("p")))
        price = -F.col("pick.p")
    else:
        raise ValueError("keep must be 'first' or 'last'")
    return (scanned.groupBy(*CAPTURE_KEY).agg(pick.alias("pick"))
            .select(*CAPTURE_KEY, F.col("pick.captured_at").alias("captured_at"),
                    price.alias("price")))


def valid_quote(blocked: Iterable[str] = ()):
    """Positive price from a named shop that is not blocked (exact, case-sensitive)."""
    cond = (F.col("price") > 0) & F.col("store_name").isNotNull()
    blocked = list(blocked)
    if blocked:
        cond = cond & ~F.col("store_name").isin(blocked)
    return F.coalesce(cond, F.lit(False))


def filter_valid_quotes(quotes: DataFrame, blocked: Iterable[str] = ()) -> DataFrame:
    return quotes.filter(valid_quote(blocked))


def outlier_stats(quotes: DataFrame, lo: float, hi: float, group=PRODUCT_WEEK) -> DataFrame:
    """Per product and week: mean price, and whether any quote leaves the band.

    The deviation 100 * (price / mean - 1) is monotone in price, so checking the
    cheapest and dearest quote decides the whole group.
    """
    stats = quotes.groupBy(*group).agg(
        F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    dev_min = F.lit(100.0) * (F.col("min_price") / F.col("mean_price") - F.lit(1.0))
    dev_max = F.lit(100.0) * (F.col("max_price") / F.col("mean_price") - F.lit(1.0))
    return stats.select(*group, "mean_price",
                        F.coalesce((dev_min < lo) | (dev_max > hi), F.lit(False)).alias("review"))


def quarantine_outliers(quotes: DataFrame, lo: float = config.OUTLIER_LIMITS[0],
                        hi: float = config.OUTLIER_LIMITS[1]) -> DataFrame:
    """Flag every quote of a product-week for review when one quote deviates more
    than the limits (strict) from the product's mean price that week."""
    stats = outlier_stats(quotes, lo, hi)
    q = quotes.alias("q")
    s = stats.alias("s")
    joined = q.join(s, null_safe_on(q, s, PRODUCT_WEEK), "inner")
    return joined.select(
        "q.*", F.col("s.mean_price").alias("mean_price"),
        (F.lit(100.0) * (F.col("q.price") / F.col("s.mean_price") - F.lit(1.0))).alias("deviation"),
        F.col("s.review").alias("review"))


def chosen_captures(quotes: DataFrame, keep: str = "first") -> DataFrame:
    """The whole row of the capture that ``keep_one_capture`` chooses per product, shop and link.

    Captures equal in time and price are told apart by their other columns. An aggregation
    like there, so that many captures of one link are reduced before they meet in a task.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    rest = [c for c in quotes.columns if c not in [*CAPTURE_KEY, "captured_at", "price"]]
    if keep == "first":
        nulls_last = [x for c in ["price", *rest] for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
        pick = F.min(F.struct("captured_at", *nulls_last))
    else:
        pick = F.max(F.struct("captured_at", (-F.col("price")).alias("_low"), *rest, "price"))
    return (quotes.groupBy(*CAPTURE_KEY).agg(pick.alias("_pick"))
            .select(*[c if c in CAPTURE_KEY else F.col(f"_pick.{c}").alias(c) for c in quotes.columns]))


def score_captures(valid: DataFrame, limits: tuple[float, float] = config.OUTLIER_LIMITS,
                   bundles: Iterable[int] | DataFrame = (), accessories: DataFrame | None = None) -> DataFrame:
    """Valid captures with their deviation from the product-week mean and their stage,
    'kept' or 'outliers'; prices of bundles and of accessories are added up before."""
    valid = sum_bundle_prices(valid, bundles)
    if accessories is not None:
        valid = add_accessory_prices(valid, accessories)
    stats = outlier_stats(valid, limits[0], limits[1]).alias("s")
    v = valid.alias("v")
    return (v.join(stats, null_safe_on(v, stats, PRODUCT_WEEK), "inner")
            .select("v.*", F.col("s.mean_price").alias("mean_price"),
                    F.when(F.col("s.review"), "outliers").otherwise("kept").alias("stage"))
            .withColumn("deviation",
                        F.lit(100.0) * (F.col("price") / F.col("mean_price") - F.lit(1.0))))


def tag_cleaning_stages(scanned: DataFrame, blocked: Iterable[str] = (),
                        keep: str = "first",
                        limits: tuple[float, float] = config.OUTLIER_LIMITS,
                        bundles: Iterable[int] | DataFrame = (), accessories: DataFrame | None = None) -> DataFrame:
    """Each distinct quote row with the cleaning stage that removes it, or 'kept'.

    ``copies`` is how many input rows the distinct row stands for; all but one of
    them are exact duplicates. Stages run in order: duplicates, repeat captures,
    invalid quotes, outlier products. The distinct rows, the chosen captures and the result
    are written once each, so that no reader computes them again.
    ``bundles`` and ``accessories`` are those of ``sum_bundle_prices`` and
    ``add_accessory_prices``.
    """
    distinct = materialize(scanned.groupBy(*scanned.columns).agg(F.count(F.lit(1)).alias("copies")), "distinct-quotes")
    chosen = materialize(chosen_captures(distinct, keep), "chosen-quotes")
    scored = score_captures(chosen.filter(valid_quote(blocked)), limits, bundles, accessories)
    removed_early = (distinct.subtract(chosen).withColumn("stage", F.lit("repeat_captures"))
                     .unionByName(chosen.filter(~valid_quote(blocked)).withColumn("stage", F.lit("invalid")))
                     .withColumn("mean_price", F.lit(None).cast("double"))
                     .withColumn("deviation", F.lit(None).cast("double")))
    keep_cols = scanned.columns + ["copies", "stage", "mean_price", "deviation"]
    return materialize(scored.select(*keep_cols).unionByName(removed_early.select(*keep_cols)), "tagged-quotes")


def clean_quotes(scanned: DataFrame, blocked: Iterable[str] = (), keep: str = "first",
                 limits: tuple[float, float] = config.OUTLIER_LIMITS,
                 bundles: Iterable[int] | DataFrame = (), accessories: DataFrame | None = None) -> DataFrame:
    """The quotes that survive every cleaning stage, category trimmed.

    Same rows as the 'kept' stage of ``tag_cleaning_stages``, without computing the
    removed rows: only the valid captures are written and scored.
    """
    valid = chosen_captures(scanned, keep).filter(valid_quote(blocked))
    scored = score_captures(materialize(valid, "valid-quotes"), limits, bundles, accessories)
    return scored.filter(F.col("stage") == "kept").withColumn("category", F.trim("category"))


def bundle_priced_quotes(scanned: DataFrame, bundles: DataFrame, accessories: DataFrame) -> DataFrame:
    """Valid captures judged by prices that include bundle parts and accessories.

    Adds ``quoted_price``, the price before, and ``adjustment``: 'bundle', 'accessory' or
    'none'. The other columns are those of ``score_captures``.
    """
    valid = chosen_captures(scanned).filter(valid_quote())
    valid = materialize(valid, "valid-quotes").withColumn("quoted_price", F.col("price"))
    known = bundles.select("product_code").distinct().withColumn("is_bundle", F.lit(True))
    # Valid prices are positive, so an accessory with quotes always raises its parent's price.
    adjustment = (F.when(F.col("is_bundle"), "bundle")
                  .when(F.col("price") > F.col("quoted_price"), "accessory").otherwise("none"))
    return (score_captures(valid, bundles=bundles, accessories=accessories).join(known, "product_code", "left")
            .withColumn("adjustment", adjustment))


def clean_quotes_from_stages(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("stage") == "kept").withColumn("category", F.trim("category"))


def review_quotes_from_stages(tagged: DataFrame) -> DataFrame:
    """Quotes sent to review by the outlier rule, with their deviation."""
    return tagged.filter(F.col("stage") == "outliers")


def cleaning_funnel(tagged: DataFrame) -> DataFrame:
    """Rows removed per stage and report, zero counts included; they sum to input rows."""
    per_stage = tagged.groupBy("report_date", "stage").agg(F.count(F.lit(1)).alias("n"))
    dups = (tagged.groupBy("report_date")
            .agg(F.sum(F.col("copies") - 1).alias("n"))
            .withColumn("stage", F.lit("duplicates")))
    counts = per_stage.unionByName(dups.select("report_date", "stage", "n"))
    grid = (tagged.select("report_date").distinct()
            .withColumn("stage", F.explode(F.array(*[F.lit(s) for s in STAGES]))))
    g = grid.alias("g")
    c = counts.groupBy("report_date", "stage").agg(F.sum("n").alias("n")).alias("c")
    return (g.join(c, null_safe_on(g, c, ["report_date", "stage"]), "left")
            .select(F.col("g.report_date").alias("report_date"), F.col("g.stage").alias("stage"),
                    F.coalesce(F.col("c.n"), F.lit(0)).cast("bigint").alias("rows")))


def product_benchmark(clean: DataFrame) -> DataFrame:
    """Per product and report: mean clean price (one quote per link) and distinct shops."""
    return clean.groupBy("report_date", "product_code").agg(
        F.min(F.trim("category")).alias("category"),
        F.avg("price").alias("benchmark"),
        F.countDistinct("store_id").alias("n_sources"))


def food_products(scanned: DataFrame, exempt_label: str = "food") -> DataFrame:
    """Products with any quote in the VAT-exempt category (matched on folded text)."""
    return (scanned.filter(C.fold_text("category") == exempt_label)
            .select("product_code").distinct()
            .withColumn("is_food", F.lit(True)))


def quote_profile(scanned: DataFrame) -> DataFrame:
    """Before cleaning, per report and category: products, quotes, quotes per product."""
    return (scanned.groupBy("report_date", F.trim("category").alias("category"))
            .agg(F.countDistinct("product_code").alias("products"),
                 F.count(F.lit(1)).alias("quotes"))
            .withColumn("quotes_per_product",
                        F.try_divide(F.col("quotes").cast("double"), F.col("products"))))


def first_seen_products(scanned: DataFrame) -> DataFrame:
    """Products counted once, in the earliest report that quotes them."""
    first = (scanned.filter(F.col("product_code").isNotNull() & F.col("report_date").isNotNull())
             .groupBy("product_code")
             .agg(F.min(F.struct(F.col("report_date"),
                                 F.trim("category").isNull().alias("no_category"),
                                 F.trim("category").alias("category"))).alias("first")))
    return (first.groupBy(F.col("first.report_date").alias("report_date"),
                          F.col("first.category").alias("category"))
            .agg(F.count(F.lit(1)).alias("new_products")))


def reports_per_category(scanned: DataFrame) -> DataFrame:
    return (scanned.groupBy(F.trim("category").alias("category"))
            .agg(F.countDistinct("report_date").alias("reports")))


def recode_categories(quotes: DataFrame) -> DataFrame:
    """One label per drifting category spelling: folded text, final plural 's' dropped
    when the singular is itself a label ('Others' -> 'other')."""
    cats = quotes.select("category").distinct().withColumn("base", C.fold_text("category"))
    labels = cats.select(F.col("base").alias("known")).filter(F.col("known").isNotNull()).distinct()
    singular = F.when(F.col("base").endswith("s"), F.expr("substring(base, 1, length(base) - 1)"))
    with_candidate = cats.withColumn("singular", singular)
    joined = with_candidate.join(labels, with_candidate["singular"] == labels["known"], "left")
    return joined.select("category",
                         F.when(F.col("known").isNotNull(), F.col("singular"))
                         .otherwise(F.col("base")).alias("label"))


def sum_bundle_prices(quotes: DataFrame, bundles: Iterable[int] | DataFrame) -> DataFrame:
    """For multi-part products, every quote's price becomes the sum over all of
    that product's quotes in the report (all shops together).

    ``bundles`` lists the products, or is a table with their ``product_code``.
    """
    if isinstance(bundles, DataFrame):
        parts = quotes.join(bundles, "product_code", "left_semi")
    elif ids := list(bundles):
        parts = quotes.filter(F.col("product_code").isin(ids))
    else:
        return quotes
    totals = (parts
              .groupBy("report_date", "product_code").agg(F.sum("price").alias("bundle_price")))
    q = quotes.alias("q")
    t = totals.alias("t")
    joined = q.join(t, null_safe_on(q, t, PRODUCT_WEEK), "left")
    return joined.select(*[F.col(f"q.{c}") for c in quotes.columns if c != "price"],
                         F.coalesce(F.col("t.bundle_price"), F.col("q.price")).alias("price")
                         ).select(*quotes.columns)


def add_accessory_prices(quotes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add an accessory's mean quoted price in the report to each quote of its parent.

    ``pairs`` has ``parent_code`` and ``accessory_code``. A missing accessory adds 0.
    """
    acc = (quotes.join(pairs, quotes["product_code"] == pairs["accessory_code"], "inner")
           .groupBy("report_date", "parent_code", "accessory_code")
           .agg(F.avg("price").alias("addon"))
           .groupBy("report_date", "parent_code").agg(F.sum("addon").alias("addon")))
    q = quotes.alias("q")
    a = acc.alias("a")
    cond = q["report_date"].eqNullSafe(a["report_date"]) & (q["product_code"] == a["parent_code"])
    return (q.join(a, cond, "left")
            .select(*[F.col(f"q.{c}") for c in quotes.columns if c != "price"],
                    (F.col("q.price") + F.coalesce(F.col("a.addon"), F.lit(0.0))).alias("price"))
            .select(*quotes.columns))

"""Purchase cohorts: retention, time to repurchase and input checks.

A cohort is the set of customers whose first purchase fell in one
calendar month. Later purchases are paired with the cohort by customer,
and the month offset between first and later purchase gives the retention
curve. Only the first purchase is filtered by product line; a repurchase
in any line counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import (
    diff_calendar_months,
    diff_days,
    format_month_year,
    parse_dotted_date,
    ratio,
    round_half_up_ratio,
)

RESTAURANT = "Restaurant"
RETAIL = "Retail"
# The product lines the cohort analysis expects in the first-purchase file.
KNOWN_LINES = [RESTAURANT, RETAIL]


def parsed_first_purchases(first_purchases: DataFrame) -> DataFrame:
    """First purchases with ``first_date`` parsed; unparseable rows dropped."""
    return (first_purchases
            .select("user_id", "product_line",
                    parse_dotted_date("first_purchase_date").alias("first_date"))
            .where(F.col("first_date").isNotNull()))


def purchase_months(purchases: DataFrame) -> DataFrame:
    """Distinct (user, month of a later purchase) pairs.

    Collapsing to one row per customer and month before any join keeps a
    heavy buyer's rows from multiplying through the cohort join: whatever
    the purchase volume, a customer contributes at most one row per month.
    """
    return (purchases
            .select("user_id", F.trunc(parse_dotted_date("purchase_date"), "month")
                    .alias("purchase_month"))
            .where(F.col("purchase_month").isNotNull())
            .distinct())


def cohort_retention(first_purchases: DataFrame, purchases: DataFrame,
                     product_line: str | None = RESTAURANT) -> DataFrame:
    """Repurchasers and retention rate per cohort month and month offset.

    ``product_line`` selects the cohort by the first purchase's line, compared
    exactly; ``None`` computes every line at once and adds a ``product_line``
    column. ``cohort_size`` counts cohort rows including repeats.
    ``month_diff`` is the number of calendar months from the first to the
    later purchase; offset 0 is dropped and negative offsets (purchases
    recorded before the first one) are kept. Offsets without repurchasers
    have no row, and retention is not cumulative. Rows come sorted by
    cohort month in time order, then offset.
    """
    firsts = parsed_first_purchases(first_purchases)
    if product_line is None:
        keys = ["product_line"]
        firsts = firsts.where(F.col("product_line").isNotNull())
    else:
        keys = []
        firsts = firsts.where(F.col("product_line") == F.lit(product_line))
    firsts = firsts.withColumn("cohort_start", F.trunc("first_date", "month"))

    sizes = firsts.groupBy(*keys, "cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    members = firsts.select(*keys, "user_id", "cohort_start").distinct()
    # Both join sides are distinct, so each (user, cohort, later month) is one
    # row and a plain count per (cohort, offset) is the distinct user count.
    cells = (members.join(purchase_months(purchases), "user_id")
             .withColumn("month_diff", diff_calendar_months("purchase_month", "cohort_start"))
             .where(F.col("month_diff") != 0)
             .groupBy(*keys, "cohort_start", "month_diff")
             .agg(F.count(F.lit(1)).alias("num_repurchasers")))
    return (cells.join(sizes, [*keys, "cohort_start"])
            .orderBy(*keys, "cohort_start", "month_diff")
            .select(*keys,
                    format_month_year("cohort_start").alias("cohort_month"),
                    "month_diff",
                    "cohort_size",
                    "num_repurchasers",
                    round_half_up_ratio("num_repurchasers", "cohort_size", 4)
                    .alias("retention_rate")))


def unparseable_purchase_dates(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rows of either file whose date is NULL or does not parse, with the raw text."""
    def bad(df: DataFrame, date_col: str, is_first: bool) -> DataFrame:
        return (df.where(parse_dotted_date(date_col).isNull())
                .select("user_id", "purchase_id", "venue_id", "product_line",
                        F.col(date_col).alias("raw_date"), F.lit(is_first).alias("is_first")))
    return bad(first_purchases, "first_purchase_date", True).unionByName(
        bad(purchases, "purchase_date", False))


def typed_purchases(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Both purchase files as one typed table.

    Dates become ``DATE``; rows with unparseable dates are left out (see
    ``unparseable_purchase_dates`` for them). Exact repeated rows within a
    file appear once; ``is_first`` marks rows of the first-purchase file.
    """
    def typed(df: DataFrame, date_col: str, is_first: bool) -> DataFrame:
        return (df.select("user_id", "purchase_id",
                          parse_dotted_date(date_col).alias("purchase_date"),
                          "venue_id", "product_line", F.lit(is_first).alias("is_first"))
                .where(F.col("purchase_date").isNotNull()))
    # A repeat is a copy of the whole raw row, date text included, so the
    # deduplication keys on the raw text rather than on the parsed date.
    def distinct_raw(df: DataFrame) -> DataFrame:
        return df.distinct()
    return typed(distinct_raw(first_purchases), "first_purchase_date", True).unionByName(
        typed(distinct_raw(purchases), "purchase_date", False))


def first_returns(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each distinct (user, first date, product line) with ``next_date``: the user's earliest later
    purchase dated on or after the first date, in any line, or NULL."""
    firsts = parsed_first_purchases(first_purchases).distinct()
    later = (purchases.select("user_id", parse_dotted_date("purchase_date").alias("purchase_date"))
             .where(F.col("purchase_date").isNotNull())
             .distinct())
    earliest = (firsts.join(later, "user_id")
                .where(F.col("purchase_date") >= F.col("first_date"))
                .groupBy("user_id", "first_date", "product_line")
                .agg(F.min("purchase_date").alias("next_date")))
    return firsts.join(earliest, ["user_id", "first_date", "product_line"], "left")


def days_to_first_repurchase(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per cohort month and first product line: buyers, returners, mean days to return.

    Each distinct (user, first date, product line) is one first purchase.
    Its gap is the whole days to the earliest later purchase of the same
    user dated on or after the first date, in any line.
    """
    gaps = (first_returns(first_purchases, purchases)
            .withColumn("gap", diff_days("next_date", "first_date"))
            .withColumn("cohort_start", F.trunc("first_date", "month")))
    return (gaps.groupBy("cohort_start", "product_line")
            .agg(F.count(F.lit(1)).alias("first_buyers"),
                 F.count("gap").alias("returners"),
                 F.avg("gap").alias("avg_days"))
            .orderBy("cohort_start", "product_line")
            .select(format_month_year("cohort_start").alias("cohort_month"),
                    "product_line", "first_buyers", "returners", "avg_days"))


def repurchase_survival(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per product line and day after the first purchase, the share of customers who have not bought again.

    This is the Kaplan-Meier estimate. A customer is a row of ``first_returns``
    and is watched until the return, or else until the latest date in either
    file; someone who joined a week before the end counts for one week only.
    There is a row for each day on which a customer returns: ``at_risk`` have
    been watched that long without a return before that day, ``returned`` come
    back on it. Counts are summed per line and day first, so the running totals
    go over days, not customers.
    """
    last = (purchases.select(parse_dotted_date("purchase_date").alias("day"))
            .union(first_purchases.select(parse_dotted_date("first_purchase_date"))).agg(F.max("day")).first()[0])
    watched = first_returns(first_purchases, purchases).withColumn(
        "day", diff_days(F.coalesce("next_date", F.lit(last).cast("date")), "first_date"))
    days = watched.groupBy("product_line", "day").agg(F.count("*").alias("customers"), F.count("next_date").alias("returned"))
    longer = Window.partitionBy("product_line").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("product_line").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("at_risk", F.sum("customers").over(longer)).where("returned > 0")
            .withColumn("not_returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
            .select("product_line", "day", "at_risk", "returned", "not_returned"))


def customer_growth(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per calendar month, how many customers are active, new, retained, reactivated and lost.

    A customer is active in a month with a purchase in either file. Months
    without any purchase between the first and the last have a row of their
    own. The active are new, retained (active in the month before too) or
    reactivated; ``churned`` were active in the month before but are not now.
    Rows come in time order.
    """
    month = lambda column: F.trunc(parse_dotted_date(column), "month").alias("start")
    active = (first_purchases.select("user_id", month("first_purchase_date")).union(purchases.select("user_id", month("purchase_date")))
              .where("start IS NOT NULL").distinct())
    # A customer has at most one row a month here.
    before = F.lag("start").over(Window.partitionBy("user_id").orderBy("start"))
    gap = diff_calendar_months("start", before)
    counts = active.withColumn("gap", gap).groupBy("start").agg(
        F.count("*").alias("active"), F.count_if(F.col("gap").isNull()).alias("new_customers"),
        F.count_if(F.col("gap") == 1).alias("retained"), F.count_if(F.col("gap") > 1).alias("reactivated"))
    calendar = active.agg(F.min("start").alias("a"), F.max("start").alias("b")).select(
        F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("start"))
    names = ["active", "new_customers", "retained", "reactivated"]
    filled = calendar.join(counts, "start", "left").select("start", *(F.coalesce(c, F.lit(0)).alias(c) for c in names))
    previous = F.coalesce(F.lag("active").over(Window.orderBy("start")), F.lit(0))
    return (filled.withColumn("churned", previous - F.col("retained")).orderBy("start")
            .select(format_month_year("start").alias("month"), *names, "churned"))


def venue_repurchase_rates(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per first-purchase venue: customers, and how many bought again anywhere and there.

    A customer is a distinct user whose first purchase (parseable date,
    non-NULL user and venue) was at the venue. They bought again when some
    later purchase of theirs, at any venue, is dated on or after that first
    purchase, and again at the same venue when such a purchase was at that
    venue. Later purchases are reduced to each user's and each (user,
    venue)'s latest date before they meet the first purchases, so a heavy
    buyer adds one row per venue, and the per-venue distinct counts are
    combined map-side, so a venue with most customers never has to fit one
    task.
    """
    firsts = (first_purchases
              .select("user_id", "venue_id",
                      parse_dotted_date("first_purchase_date").alias("first_date"))
              .where(F.col("first_date").isNotNull() & F.col("user_id").isNotNull()
                     & F.col("venue_id").isNotNull())
              .distinct())
    later = (purchases.select("user_id", "venue_id",
                              parse_dotted_date("purchase_date").alias("purchase_date"))
             .where(F.col("purchase_date").isNotNull()))
    last_any = later.groupBy("user_id").agg(F.max("purchase_date").alias("last_any"))
    last_here = (later.groupBy("user_id", "venue_id")
                 .agg(F.max("purchase_date").alias("last_here")))
    flagged = (firsts.join(last_any, "user_id", "left")
               .join(last_here, ["user_id", "venue_id"], "left")
               .select("venue_id", "user_id",
                       (F.col("last_any") >= F.col("first_date")).alias("again"),
                       (F.col("last_here") >= F.col("first_date")).alias("again_here")))
    return (flagged.groupBy("venue_id")
            .agg(F.count_distinct("user_id").alias("customers"),
                 F.count_distinct(F.when(F.col("again"), F.col("user_id"))).alias("repurchasers"),
                 F.count_distinct(F.when(F.col("again_here"), F.col("user_id")))
                 .alias("same_venue_repurchasers"))
            .withColumn("repurchase_rate", ratio("repurchasers", "customers"))
            .withColumn("same_venue_rate", ratio("same_venue_repurchasers", "customers")))


def _checks(*pairs: tuple[str, Column]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(name).alias("check"), value.cast("long").alias("rows"))
                               for name, value in pairs]))


def _surplus_copies(df: DataFrame) -> DataFrame:
    """One row, ``n`` = rows minus distinct rows (NULLs compare equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("n")))


def purchase_integrity_report(first_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Counts of rows that break the cohort analysis's assumptions, one row per check.

    Every check is present with 0 when the files are clean. Each file is
    summarised by global aggregates, so the report is a handful of scans
    and no row ever reaches the driver.
    """
    f_date = parse_dotted_date("first_purchase_date")
    p_date = parse_dotted_date("purchase_date")
    first_stats = first_purchases.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(f_date.isNull()).alias("bad"),
        F.count_if(F.col("product_line").isNull()
                   | ~F.col("product_line").isin(*KNOWN_LINES)).alias("other"))
    purchase_stats = purchases.agg(F.count_if(p_date.isNull()).alias("bad"))
    first_users = first_purchases.select("user_id").distinct()
    no_first = (purchases.join(first_users, "user_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("n")))
    earliest_first = (first_purchases.select("user_id", f_date.alias("first_date"))
                      .groupBy("user_id").agg(F.min("first_date").alias("first_date")))
    before_first = (purchases.select("user_id", p_date.alias("purchase_date"))
                    .join(earliest_first, "user_id")
                    .agg(F.count_if(F.col("purchase_date") < F.col("first_date")).alias("n")))
    parts = [
        first_stats.select(_checks(("first_bad_date", F.col("bad")),
                                   ("first_other_line", F.col("other")))),
        _surplus_copies(first_purchases).select(_checks(("first_repeated", F.col("n")))),
        purchase_stats.select(_checks(("purchase_bad_date", F.col("bad")))),
        _surplus_copies(purchases).select(_checks(("purchase_repeated", F.col("n")))),
        no_first.select(_checks(("purchase_no_first", F.col("n")))),
        before_first.select(_checks(("purchase_before_first", F.col("n")))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("col.check", "col.rows")


# Incremental retention: the table is kept current as purchase batches arrive.
# Derived state lives under one job folder:
#   members/        cohort members (user, cohort month) of the chosen line
#   sizes/          cohort sizes
#   pairs/batch=b/purchase_month=m   distinct (cohort, offset, user) triples
#                   that batch b contributed for purchases in month m
#   retention/batch=b   the retention table after batch b
# A cell (cohort, offset) belongs to exactly one purchase month, so a batch
# only needs the stored triples of the months it holds: a month folder the
# batch does not touch is never read again.
PAIRS_SCHEMA = "cohort_start DATE, month_diff INT, user_id STRING, batch STRING, purchase_month DATE"
RETENTION_SCHEMA = ("cohort_start DATE, cohort_month STRING, month_diff INT, cohort_size BIGINT, "
                    "num_repurchasers BIGINT, retention_rate DOUBLE")


def start_incremental_retention(spark, job_dir: str, first_purchases: DataFrame,
                                product_line: str = RESTAURANT) -> None:
    """Record the cohorts from the first-purchase batch (once; reruns keep them)."""
    from clientele.sources import snapshots
    firsts = (parsed_first_purchases(first_purchases)
              .where(F.col("product_line") == F.lit(product_line))
              .withColumn("cohort_start", F.trunc("first_date", "month")))
    if not snapshots.is_committed(spark, f"{job_dir}/members"):
        (firsts.select("user_id", "cohort_start").distinct()
         .write.mode("overwrite").parquet(f"{job_dir}/members"))
    if not snapshots.is_committed(spark, f"{job_dir}/sizes"):
        (firsts.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
         .write.mode("overwrite").parquet(f"{job_dir}/sizes"))


def apply_purchase_batch(spark, job_dir: str, batch_id: str, purchases: DataFrame) -> str:
    """Merge one batch of later purchases into the retention table.

    The batch's (cohort, offset, user) triples are stored; the cells the
    batch touches are recounted from the stored triples of this and
    earlier batches (never from raw files) and merged over the previous
    table. Distinct users make overlaps between batches harmless, and a
    committed batch is skipped, so reruns and restarts never double count.
    A batch whose id sorts before a committed one is refused.
    Returns the path of the table after this batch.
    """
    from clientele.sources import snapshots
    table_dir, pairs_dir = f"{job_dir}/retention", f"{job_dir}/pairs"
    target = snapshots.snapshot_path(table_dir, batch_id)
    if snapshots.is_committed(spark, target):
        return target
    snapshots.refuse_late(spark, table_dir, batch_id)
    members = spark.read.parquet(f"{job_dir}/members")
    sizes = spark.read.parquet(f"{job_dir}/sizes")
    triples = (members.join(purchase_months(purchases), "user_id")
               .withColumn("month_diff", diff_calendar_months("purchase_month", "cohort_start"))
               .where(F.col("month_diff") != 0)
               .select("cohort_start", "month_diff", "user_id", "purchase_month").distinct())
    batch_pairs = snapshots.snapshot_path(pairs_dir, batch_id)
    (triples.write.mode("overwrite").partitionBy("purchase_month").parquet(batch_pairs))
    # Only the folders of the months this batch holds are read, found by
    # listing folder names (one per batch and month, never the data).
    months = snapshots.partition_folders(spark, batch_pairs, "purchase_month")
    folders = [folder for b in snapshots.committed_batches(spark, pairs_dir) if b <= batch_id
               for m, folder in snapshots.partition_folders(
                   spark, snapshots.snapshot_path(pairs_dir, b), "purchase_month").items()
               if m in months]
    cell = ["cohort_start", "month_diff"]
    stored = (spark.read.schema(PAIRS_SCHEMA).option("basePath", pairs_dir).parquet(*folders)
              if folders else spark.createDataFrame([], PAIRS_SCHEMA))
    touched = stored.where(F.col("batch") == batch_id).select(*cell).distinct()
    cells = (stored.join(touched, cell, "left_semi")
             .groupBy(*cell).agg(F.count_distinct("user_id").alias("num_repurchasers"))
             .join(sizes, "cohort_start")
             .select("cohort_start", format_month_year("cohort_start").alias("cohort_month"),
                     "month_diff", "cohort_size", "num_repurchasers",
                     round_half_up_ratio("num_repurchasers", "cohort_size", 4)
                     .alias("retention_rate")))
    previous = snapshots.latest_before(spark, table_dir, batch_id)
    if previous is not None:
        kept = spark.read.schema(RETENTION_SCHEMA).parquet(previous).join(touched, cell,
                                                                          "left_anti")
        cells = kept.unionByName(cells)
    cells.write.mode("overwrite").parquet(target)
    return target


def incremental_retention_table(spark, job_dir: str) -> DataFrame:
    """The current retention table, sorted by cohort in time order, then offset."""
    from clientele.sources import snapshots
    latest = snapshots.latest_before(spark, f"{job_dir}/retention")
    table = (spark.read.schema(RETENTION_SCHEMA).parquet(latest) if latest
             else spark.createDataFrame([], RETENTION_SCHEMA))
    return (table.orderBy("cohort_start", "month_diff")
            .select("cohort_month", "month_diff", "cohort_size", "num_repurchasers",
                    "retention_rate"))

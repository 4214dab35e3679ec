"""Revenue credited to the traffic sources that led to each order.

A visitor's visits and orders are laid on one time line and read with running
totals. How many visits an order has behind it, and how much credit a visit has
gathered, are then differences of two totals, so no order is ever paired with
its visits, however many there are. Visitors who never order drop out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import scale_micros
from clientele.operators.traffic import REVENUE, SOURCE, TRANSACTIONS, session_month

LOOKBACK_SECONDS = 30 * 24 * 3600
DIRECT = "(direct)"
# Shares of an order are exact to this many digits of a millionth, so that totals can be subtracted.
SHARE = "decimal(28,10)"


def _orders(sessions: DataFrame) -> DataFrame:
    """Revenue in micro-units per visitor, moment and month; repeated session rows count once."""
    return (sessions.where((F.col(TRANSACTIONS) >= 1) & F.col(REVENUE).isNotNull()).distinct()
            .groupBy("fullVisitorId", F.col("visitStartTime").alias("at"), session_month().alias("month"))
            .agg(F.sum(REVENUE).alias("revenue")))


def _with_touches(orders: DataFrame, touches: DataFrame, lookback: int) -> DataFrame:
    """``orders`` with the number of their touches, the first one and the last that was not direct.

    Each order stands on the time line twice: before the touches at the
    opening of its window, and after those at its own moment.
    """
    touch = F.struct("at", "source")
    order = F.struct("at", "month", "revenue")
    none = F.lit(None)
    line = (touches.select("fullVisitorId", "at", F.lit(1).alias("kind"), touch.alias("touch"), none.cast(orders.select(order).schema[0].dataType).alias("order"))
            .union(orders.select("fullVisitorId", F.explode(F.array(
                F.struct((F.col("at") - lookback).alias("at"), F.lit(0).alias("kind")), F.struct("at", F.lit(2).alias("kind")))).alias("stop"), order.alias("order"))
                .select("fullVisitorId", "stop.at", "stop.kind", none.cast(touches.select(touch).schema[0].dataType), "order")))
    up_to = Window.partitionBy("fullVisitorId").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    from_on = Window.partitionBy("fullVisitorId").orderBy(F.desc("at"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    indirect = F.when(~F.col("touch.source").eqNullSafe(F.lit(DIRECT)), F.col("touch"))
    read = line.withColumns({"so_far": F.count("touch").over(up_to), "last_indirect": F.max(indirect).over(up_to), "next": F.min("touch").over(from_on)})
    opening, own = F.col("kind") == 0, F.col("kind") == 2
    return (read.where("order IS NOT NULL").groupBy("fullVisitorId", "order")
            .agg((F.max(F.when(own, F.col("so_far"))) - F.max(F.when(opening, F.col("so_far")))).alias("n_touches"),
                 F.max(F.when(opening, F.col("next"))).alias("first"), F.max(F.when(own, F.col("last_indirect"))).alias("last"))
            .select("fullVisitorId", "order.*", "n_touches", "first", F.when(F.col("last.at") >= F.col("order.at") - lookback, F.col("last")).alias("last")))


def _linear(orders: DataFrame, touches: DataFrame, lookback: int) -> DataFrame:
    """Per month and source, the equal shares of all orders that its touches led to.

    A touch gathers the orders from its own moment to the end of its window:
    the running total of shares at the end, less that before its moment.
    """
    shares = orders.select("fullVisitorId", "month", "at", (F.col("revenue").cast("decimal(18,0)") / F.col("n_touches")).cast(SHARE).alias("share"))
    spans = shares.groupBy("fullVisitorId", "month").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    stops = F.explode(F.array(F.struct("at", F.lit(0).alias("kind")), F.struct((F.col("at") + lookback).alias("at"), F.lit(2).alias("kind"))))
    line = (touches.join(spans, "fullVisitorId").where(F.col("at").between(F.col("low") - lookback, F.col("high")))
            .select("fullVisitorId", "month", "source", stops.alias("stop"))
            .select("fullVisitorId", "month", "source", "stop.at", "stop.kind", F.lit(None).cast(SHARE).alias("share"))
            .union(shares.select("fullVisitorId", "month", F.lit(None), "at", F.lit(1), "share")))
    up_to = Window.partitionBy("fullVisitorId", "month").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    read = line.withColumns({"total": F.coalesce(F.sum("share").over(up_to), F.lit(0)), "n": F.count("share").over(up_to)}).where("kind != 1")
    gathered = lambda total: F.sum(F.when(F.col("kind") == 2, F.col(total)).otherwise(-F.col(total)))
    return (read.groupBy("month", "source").agg(gathered("total").alias("credit"), gathered("n").alias("n")).where("n > 0")
            .select(F.lit("linear").alias("model"), "month", "source", F.col("credit").cast("double").alias("credit")))


def attribute_revenue(sessions: DataFrame, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Revenue per attribution model, month of the order and traffic source.

    An order is a session with a transaction and a revenue. Its touches are the
    visitor's distinct pairs of start time and source, from ``lookback``
    seconds before it up to its own. ``first_touch`` credits the first,
    ``last_non_direct`` the last whose source is not ``(direct)`` (or
    ``(direct)`` if there is none), ``linear`` all of them equally. At one
    moment sources follow in byte order, NULL first; a NULL source is a source
    of its own. Repeated session rows count once.
    """
    orders = _orders(sessions)
    buyers = orders.select("fullVisitorId").distinct()
    touches = (sessions.select("fullVisitorId", F.col("visitStartTime").alias("at"), F.col(SOURCE).alias("source"))
               .join(buyers, "fullVisitorId", "left_semi").distinct())
    led = _with_touches(orders, touches, lookback).checkpoint()
    whole = led.select("month", "revenue", F.explode(F.array(
        F.struct(F.lit("first_touch").alias("model"), F.col("first.source").alias("source")),
        F.struct(F.lit("last_non_direct").alias("model"), F.when(F.col("last").isNull(), DIRECT).otherwise(F.col("last.source")).alias("source")))).alias("to"))
    credited = whole.groupBy("to.model", "month", "to.source").agg(F.sum("revenue").cast("double").alias("credit"))
    return credited.union(_linear(led, touches, lookback)).select("model", "month", "source", scale_micros("credit").alias("revenue"))

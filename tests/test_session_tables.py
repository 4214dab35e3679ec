"""Removing and counting copies of session rows."""

import pytest
from pyspark.sql import functions as F

from clientele.operators import session_tables
from clientele.sources import read_table


@pytest.mark.parametrize("few", [session_tables.FEW_REPEATS, 0])
def test_copies_are_removed_and_counted(spark, sf0001, monkeypatch, few):
    monkeypatch.setattr(session_tables, "FEW_REPEATS", few)
    rows = read_table(spark, sf0001, "sessions").distinct().checkpoint()
    bounced, viewed = (rows.orderBy("visitId").limit(1).withColumn("totals", F.col("totals").withField("bounces", F.lit(b)).withField("newVisits", F.lit(n)))
                       for b, n in ((7, None), (None, 7)))  # two rows that differ only in which of two fields is null
    rows = rows.union(bounced).union(viewed).checkpoint()
    some = rows.orderBy("visitId", "fullVisitorId").limit(20).checkpoint()
    delivered = rows.union(some).union(some)
    kept = session_tables.distinct_sessions(delivered)
    assert kept.columns == rows.columns
    assert kept.exceptAll(rows).isEmpty() and rows.exceptAll(kept).isEmpty()
    copies = {r["copies"]: r["count"] for r in session_tables.session_copies(delivered).groupBy("copies").count().collect()}
    assert copies == {1: rows.count() - 20, 3: 20}


def test_whole_rows_are_not_held_to_find_copies(spark, sf0001):
    sessions = read_table(spark, sf0001, "sessions")
    for df in (session_tables.session_copies(sessions), session_tables.distinct_sessions(sessions)):
        plan = df._jdf.queryExecution().executedPlan().toString().partition("FileScan")[0]
        assert not any("hits#" in line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line), plan

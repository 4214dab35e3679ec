"""The fixity audit finds exactly the records that differ. The damage is made up for the test."""

from pyspark.sql import functions as F

from clientele.llm.fixity import archive_records, audit, hash_tree, record_hashes


def test_finds_changed_missing_and_added_records(spark):
    pages = [(i, f"http://a.test/{i}", "é<p>" * (i % 700)) for i in range(2500)] + [(None, None, None), (7, "http://a.test/7", None)]
    pages_as_records = archive_records(spark.createDataFrame(pages, "page_id long, url string, html string")).checkpoint()
    records = record_hashes(pages_as_records).checkpoint()
    ends = {}
    for r in pages_as_records.collect():
        ends[r.archive] = ends.get(r.archive, 0) + len(r.record)
    last = {r.archive: r.offset for r in records.orderBy("offset").collect()}
    assert all(0 <= last[a] < ends[a] for a in ends) and records.select("archive", "offset").distinct().count() == len(pages)
    assert records.count() == len(pages)
    tree = hash_tree(records)
    assert audit(tree, hash_tree(records)).collect() == []
    rows = {r.page_id: (r.archive, r.offset) for r in records.where("page_id > 7").collect()}
    other = (records.where(~F.col("page_id").eqNullSafe(F.lit(1500)))
             .withColumn("hash", F.when(F.col("page_id").isin(20, 2400), F.sha2(F.lit(b"x"), 256)).otherwise(F.col("hash")))
             .unionByName(spark.createDataFrame([(99, 5, 1, "y")], "archive long, offset long, page_id long, hash string")))
    found = {(r.archive, r.offset, r.fault) for r in audit(tree, hash_tree(other)).collect()}
    assert found == {(*rows[1500], "missing"), (*rows[20], "changed"), (*rows[2400], "changed"), (99, 5, "added")}
    empty = hash_tree(records.limit(0))
    assert audit(empty, empty).collect() == []

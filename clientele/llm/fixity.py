"""Fixity of archived web records: hash trees over two replicas, compared from the root down.

A record is hashed at its offset in its archive. Hashes of neighbouring offsets
are hashed together, level by level, up to one root for each archive. Replicas
with equal roots are equal; elsewhere only the branches that differ are
followed, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.runtime import shared_dir

# A lowest range spans 64 KB of an archive; each range above spans 32 of those below.
RANGE_BITS = 16
FAN_BITS = 5
LEVELS = 6
ARCHIVE_PAGES = 1000


def archive_records(pages: DataFrame, archive_pages: int = ARCHIVE_PAGES) -> DataFrame:
    """Pages as WARC response records: ``archive``, ``page_id`` and the ``record``'s bytes.

    An archive holds pages with neighbouring ids, at most ``archive_pages``
    different ones. A null url or page is written as an empty one; pages
    without an id share the archive -1.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    return pages.select(F.coalesce(F.floor(F.col("page_id") / archive_pages), F.lit(-1)).alias("archive"), "page_id", record.alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``page_id`` and ``hash`` of each record, laid out by id, then hash.

    Records are hashed where they are read; only their hashes and sizes are
    sorted to find the offsets. A null record counts as empty bytes.
    """
    record = F.coalesce("record", F.lit(b""))
    before = "sum(size) OVER (PARTITION BY archive ORDER BY page_id, hash ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (records.select("archive", "page_id", F.octet_length(record).alias("size"), F.sha2(record, 256).alias("hash"))
            .select("archive", F.coalesce(F.expr(before), F.lit(0)).alias("offset"), "page_id", "hash"))


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """Levels of (archive, node, hash), records first (``node`` is the offset), roots last.

    ``hashes`` has ``archive``, ``offset`` and ``hash``. Records at one
    offset are hashed together.
    """
    shared_dir(hashes.sparkSession)
    together = F.sha2(F.array_join(F.array_sort(F.collect_list(F.struct("node", "hash"))).getField("hash"), ""), 256)
    levels = [hashes.select("archive", F.col("offset").cast("long").alias("node"), "hash").checkpoint()]
    for level in range(LEVELS):
        bits = FAN_BITS if level else RANGE_BITS
        above = F.shiftright("node", bits) if level < LEVELS - 1 else F.lit(0).cast("long")
        # the places of the nodes below are part of the hash
        below = levels[-1].withColumn("hash", F.concat_ws(":", "node", "hash"))
        levels.append(below.groupBy("archive", above.alias("above")).agg(together.alias("hash"))
                      .select("archive", F.col("above").alias("node"), "hash").checkpoint())
    return levels


def audit(tree: list[DataFrame], other: list[DataFrame]) -> DataFrame:
    """Records in which two replicas differ: ``archive``, ``offset`` and ``fault``.

    ``fault`` is ``changed``, ``missing`` (only in the first replica) or
    ``added`` (only in the second). Only children of differing nodes are
    compared.
    """
    differing = None
    # Each level reads the written result of the one above; otherwise the plan would double at every level.
    for level in reversed(range(len(tree))):
        sides = []
        for levels, name in ((tree, "one"), (other, "two")):
            side = levels[level].withColumnRenamed("hash", name)
            if differing is not None:
                bits = FAN_BITS if level else RANGE_BITS
                above = F.shiftright("node", bits) if level < len(tree) - 2 else F.lit(0).cast("long")
                side = side.withColumn("above", above).join(differing, ["archive", "above"], "left_semi").drop("above")
            sides.append(side)
        found = sides[0].join(sides[1], ["archive", "node"], "full").where("NOT one <=> two").checkpoint()
        differing = found.select("archive", F.col("node").alias("above"))
    fault = F.when(F.col("two").isNull(), "missing").when(F.col("one").isNull(), "added").otherwise("changed")
    return found.select("archive", F.col("node").alias("offset"), fault.alias("fault"))

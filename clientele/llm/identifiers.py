"""Personal data in texts: fixed patterns, and identifiers that the corpus's own contexts reveal.

Entities found by fixed patterns, and long hexadecimal keys, are the seeds. The
text beside a seed is a lexical pattern. Patterns and the values they enclose
form a graph, scored in turns: a pattern is as good as the values known in it,
and a value is as good as the patterns around it. Good patterns reveal values
that no fixed pattern describes, such as a short password after ``token =``.

Everything is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.spans import replace_spans
from clientele.runtime import shared_dir

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "key")

# Possessive forms, so that long texts are read once; they match what the plain forms match.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Anything that may be an identifier: six characters or more without white space, a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9._%+/=@-])(?=[A-Za-z._%+/=@-]*+[0-9])[A-Za-z0-9._%+/=@-]{6,}+"
KEY = r"^[0-9A-Fa-f]{32,}$"

CONTEXT_CHARACTERS = 40
LEAST_SEEDS = 8
LEAST_CONFIDENCE = 0.6
UNKNOWN_WEIGHT = 0.25
ROUNDS = 3
RUN = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once, however often and deep in lambdas it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_all(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and apart: an array of ``start``, ``end``, ``value``, ``left`` and ``right``.

    Places count code points; ``left`` and ``right`` are up to 40 characters
    of the text beside the match, up to its neighbours.
    """
    def pieces(gaps: Column, values: Column) -> Column:
        return F.transform(values, lambda v, i: F.struct(
            F.char_length(F.get(gaps, i)).alias("gap"), F.char_length(v).alias("size"), v.alias("value"),
            F.substring(F.get(gaps, i), -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias("left"),
            F.substring(F.get(gaps, i + 1), 1, CONTEXT_CHARACTERS).alias("right")))

    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(gaps, lambda g: _let(values, lambda v: _let(pieces(g, v), _placed)))


def _placed(pieces: Column) -> Column:
    """Adds up gaps and sizes to places: within runs of 256 matches, and over runs, so that no long array grows by one."""
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN).cast("int")),
                       lambda i: F.slice(pieces, i * RUN + 1, F.lit(RUN)))
    total = lambda run: F.aggregate(run, F.lit(0), lambda sum_, p: sum_ + p["gap"] + p["size"])
    ends = lambda runs: F.aggregate(runs, F.array(F.lit(0)),
                                    lambda done, run: F.concat(done, F.array(F.element_at(done, -1) + total(run))))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,left:string,right:string>>")

    def place(run: Column, first: Column) -> Column:
        return F.aggregate(run, F.struct(first.alias("at"), empty.alias("spans")), lambda found, p: F.struct(
            (found["at"] + p["gap"] + p["size"]).alias("at"),
            F.concat(found["spans"], F.array(F.struct(
                (found["at"] + p["gap"]).alias("start"), (found["at"] + p["gap"] + p["size"]).alias("end"),
                p["value"].alias("value"), p["left"].alias("left"), p["right"].alias("right")))).alias("spans")),
            lambda found: found["spans"])

    placed = _let(runs, lambda r: _let(ends(r), lambda e: F.flatten(F.transform(r, lambda run, i: place(run, F.get(e, i))))))
    return F.when(F.size(pieces) > 0, placed).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    size = F.char_length(digits)

    def part(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, size - i + 1, F.lit(1))) - 48
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda sum_, i: sum_ + part(i)) % 10 == 0


def base_entities(text: Column) -> Column:
    """Emails, IP addresses, payment cards and phone numbers, ordered by start, then in this order."""
    some_digit = text.rlike("[0-9]")
    tests = {
        "email": (EMAIL, text.contains("@"), lambda v: F.lit(True)),
        "ip": (IP, some_digit, lambda v: F.forall(F.split(v, r"\."), lambda p: p.cast("double") <= 255)),
        "card": (CARD, some_digit, lambda v: _let(_digits(v), lambda d: F.when(
            F.char_length(d).between(12, 19), passes_luhn(d)).otherwise(False))),
        "phone": (PHONE, text.contains("+"), lambda v: F.char_length(_digits(v)).between(9, 15)),
    }
    found = []
    for rank, (kind, (pattern, possible, test)) in enumerate(tests.items()):
        passing = F.filter(find_all(text, pattern), lambda s: test(s["value"]))
        spans = F.transform(passing, lambda s: _span(s, rank, F.lit(kind)))
        found.append(F.when(possible, spans).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*found))


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string,left:string,right:string>>"


def _span(s: Column, rank: int, kind: Column) -> Column:
    return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), kind.alias("kind"),
                    s["value"].alias("value"), s["left"].alias("left"), s["right"].alias("right"))


def _context(left: Column, right: Column) -> Column:
    """The last word before a value with the signs after it, and the first character behind the value."""
    word = F.regexp_extract(F.lower(left), r"[\p{L}_]*+[^\p{L}_]*+$", 0)
    return F.concat(word, F.lit("…"), F.substring(right, 1, 1))


def reveal(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(context, found_kind): contexts whose values are identifiers.

    ``seen`` has ``value``, ``context`` and ``kind`` (null if unknown). Each
    round scores contexts by the confidence of the known values in them,
    then values by the contexts around them.
    """
    links = seen.groupBy("value", "context").agg(F.max("kind").alias("kind")).checkpoint()
    seeds = links.where("kind IS NOT NULL").groupBy("value").agg(F.max("kind").alias("known"), F.lit(1.0).alias("sure"))
    known, good = seeds, None
    for _ in range(rounds):
        sums = {k: F.coalesce(F.sum(F.when(F.col("known") == k, F.col("sure"))), F.lit(0.0)) for k in KINDS}
        scored = (links.join(known, "value", "left").groupBy("context")
                  .agg(*(s.alias(k) for k, s in sums.items()), F.count_if(F.col("known").isNull()).alias("unknown"))
                  .withColumn("best", F.greatest(*KINDS))
                  .withColumn("confidence", F.col("best") / (sum(F.col(k) for k in KINDS) + UNKNOWN_WEIGHT * F.col("unknown")))
                  .where((F.col("best") >= LEAST_SEEDS) & (F.col("confidence") >= LEAST_CONFIDENCE)))
        kind = F.coalesce(*(F.when(F.col(k) == F.col("best"), F.lit(k)) for k in KINDS))
        good = scored.select("context", kind.alias("found_kind"), "confidence").checkpoint()
        learned = (links.join(good, "context").join(seeds, "value", "left_anti").groupBy("value")
                   .agg(F.max_by("found_kind", "confidence").alias("known"),
                        (1 - F.exp(F.sum(F.log(1.0001 - F.col("confidence"))))).alias("sure")))
        known = seeds.unionByName(learned)
    return good.select("context", "found_kind")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Every document's personal data.

    ``docs`` has ``doc_id`` and ``text``; others are ignored. Returns per
    row ``doc_id``, ``row_key`` (a hash of id and text), ``base`` (see
    ``base_entities``) and ``spans``: those, all hexadecimal keys of 32 digits
    or more, and the revealed identifiers that touch no base entity, ordered
    by ``start``, with ``end`` and ``kind``. A null or empty text has none. Repeated rows have equal results.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    candidates = F.transform(find_all(text, CANDIDATE),
                             lambda s: _span(s, len(BASE_KINDS), F.when(s["value"].rlike(KEY), "key")))
    found = (docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"), base_entities(text).alias("base"),
                         F.when(text.rlike("[0-9]"), candidates).otherwise(F.array().cast(SPANS)).alias("others"))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # candidates inside or across a base entity are no values of their own
    spans = (found.where(F.size("base") + F.size("others") > 0)
             .select("row", F.explode(F.array_sort(F.concat("base", "others"))).alias("s")).select("row", "s.*"))
    before = "max(CASE WHEN rank < 4 THEN end END) OVER (PARTITION BY row ORDER BY start, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after = "min(CASE WHEN rank < 4 THEN start END) OVER (PARTITION BY row ORDER BY start DESC, rank DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    apart = (F.col("rank") < len(BASE_KINDS)) | ((F.coalesce("before", F.lit(0)) <= F.col("start"))
                                                 & (F.coalesce("after", F.col("end")) >= F.col("end")))
    seen = (spans.withColumns({"before": F.expr(before), "after": F.expr(after)}).where(apart)
            .select("row", "start", "end", "rank", "kind", F.xxhash64("value").alias("value"),
                    _context(F.col("left"), F.col("right")).alias("context")).checkpoint())
    revealed = (seen.where((F.col("rank") == len(BASE_KINDS)) & F.col("kind").isNull()).join(reveal(seen), "context").groupBy("row")
                .agg(F.collect_list(F.struct("start", "rank", "end", F.col("found_kind").alias("kind"))).alias("revealed")))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "end", "kind"))))
    # A key is one wherever it stands; only other values need a context that reveals them.
    known = found.select("doc_id", "row_key", "row", plain(F.col("base")).alias("base"),
                         plain(F.filter("others", lambda s: s["kind"].isNotNull())).alias("keys"))
    every = F.array_sort(F.concat("base", "keys", F.coalesce("revealed", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))))
    return known.join(revealed, "row", "left").select("doc_id", "row_key", "base", every.alias("spans"))


def mask_identifiers(docs: DataFrame, mask: str = "[private]") -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by ``mask``; overlapping ones are replaced once."""
    spans = (find_identifiers(docs).where(F.size("spans") > 0).dropDuplicates(["row_key"])
             .select("row_key", F.explode("spans").alias("s")).select("row_key", "s.*"))
    in_order = Window.partitionBy("row_key").orderBy("start", "rank", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(reached <= F.col("start"), F.lit(True)).cast("int")
    merged = (spans.withColumn("apart", apart).withColumn("place", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("row_key", "place").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    found = merged.groupBy(F.col("row_key").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    return (docs.join(found, F.xxhash64(F.col("doc_id").cast("long"), "text") == F.col("_key"), "left")
            .withColumn("text", replace_spans(F.col("text"), F.col("_spans"), mask)).select(*docs.columns))

"""Blocking of web pages by their address: rules first, then a trained model.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses. The table is made by rule
from words that such sites are about.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import ngrams

SHORTEST, LONGEST = 3, 5
BUCKETS = 1 << 16
STEPS = 1500
DECAY = 0.0005
BLOCKED_SHARE = 0.3

# What sites to block are about: gambling, medicines, adult content, pirated files, money schemes, advertising.
BLOCKED_WORDS = """
casino casinos bet bets betting gambling poker slots jackpot roulette blackjack lottery bingo sportsbook wager
pills pill viagra cialis meds steroids pharma xanax diet-pills potency
adult porn porno xxx sex sexy nude nudes escort escorts camgirls hentai erotic milf hookup
warez crack cracked keygen torrent torrents nulled serialz
payday quick-loans fast-cash get-rich easy-money doubler giveaway-prize replica-watches backlinks link-farm
ads adserver adtrack tracker tracking banners popunder clickbait spam
""".split()
# What harmless sites are about.
ALLOWED_WORDS = """
news herald times gazette journal library university college school museum gallery theatre cinema opera concert music guitar
piano history science physics chemistry biology maths astronomy geology medicine hospital clinic dentist doctor health
weather climate travel hotel railway airport bus bicycle cars garage garden flowers farm forest mountain river lake island beach
recipes kitchen bakery restaurant coffee tea wine cheese market bank insurance tax law court police council parliament
football tennis chess swimming running cycling hiking climbing photo painting design fashion shoes furniture carpenter plumber
electric energy solar software python linux docs wiki forum mail calendar maps dictionary grammar poetry novel books
church parish charity family baby kids toys pets dogs cats birds horses fishing sailing boats aviation space robots engineering
architecture bridge street house village town country essex sussex middlesex better alphabet adsorption tracks address analysis
betty sexton potter otters batteries pillow
pillar crackers biscuits trades roads loads beads cassette asset closet
""".split()
# Names and paths that say nothing; both kinds of sites have them.
PARTNERS = "my the best online world club city top shop live free cheap new go 24 first daily net".split()
ENDINGS = [".com", ".example.org", ".net", ".co.uk", ".example.com", ".org", ".example.net"]
PATHS = ["/", "/en/412", "/de/77.html", "/2021/03/15", "/about", "/fr/9066", "/index.php", "/es/1/", "/archive/page-2", ""]


def training_urls(words: Sequence[str]) -> list[str]:
    """Addresses, without a scheme, of made-up sites about each of ``words``: in the host's name, or in the path alone."""
    urls = []
    for i, word in enumerate(words):
        partner = [PARTNERS[(i * 5 + k) % len(PARTNERS)] for k in range(4)]
        hosts = [word, f"{partner[0]}-{word}", f"{word}-{partner[1]}", f"m.{partner[2]}{word}", f"www.{word}{partner[3]}", f"blog.{word}-{partner[0]}"]
        urls += [host + ENDINGS[(i + k) % len(ENDINGS)] + PATHS[(i + k) % len(PATHS)] for k, host in enumerate(hosts)]
        urls.append(f"{partner[1]}-{partner[3]}{ENDINGS[i % len(ENDINGS)]}/{word}{PATHS[i % len(PATHS)]}")
    return urls


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule (verdict, host, path) fits its host and all subdomains, where the
    address's path begins with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _features(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and weight of the different n-grams of each address; the squared weights of a host, and of a path, sum to 1."""
    rows, buckets, values = [], [], []
    for part, texts in enumerate((hosts, paths)):
        row, bucket = ngrams([x.replace("\n", " ").encode("utf-8", "replace") for x in texts], SHORTEST, LONGEST, BUCKETS // 2)
        row, bucket = np.divmod(np.unique(row.astype(np.int64) * (BUCKETS // 2) + bucket), BUCKETS // 2)
        rows.append(row)
        buckets.append(bucket + part * (BUCKETS // 2))
        values.append(1 / np.sqrt(np.maximum(1, np.bincount(row, minlength=len(texts))))[row])
    return np.concatenate(rows), np.concatenate(buckets), np.concatenate(values)


def train_url_model(blocked: Sequence[str] | None = None, allowed: Sequence[str] | None = None) -> np.ndarray:
    """Weights of the n-gram buckets, the bias last; addresses are given without a scheme."""
    blocked = training_urls(BLOCKED_WORDS) if blocked is None else blocked
    urls = [*blocked, *(training_urls(ALLOWED_WORDS) if allowed is None else allowed)]
    row, bucket, value = _features([u.partition("/")[0] for u in urls], ["/" + u.partition("/")[2] for u in urls])
    truth = np.arange(len(urls)) < len(blocked)
    # Most addresses are harmless, however many of each kind the table lists.
    share = np.where(truth, BLOCKED_SHARE / max(1, len(blocked)), (1 - BLOCKED_SHARE) / max(1, len(urls) - len(blocked))) * len(urls)
    # Only the buckets that occur are trained; the others keep no weight.
    used, place = np.unique(bucket, return_inverse=True)
    weights, bias = np.zeros(len(used)), 0.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-np.bincount(row, weights[place] * value, len(urls)) - bias)) - truth
        error = error * share
        weights -= 4 * (np.bincount(place, error[row] * value, len(used)) / len(urls) + DECAY / len(urls) * weights)
        bias -= error.mean()
    found = np.zeros(BUCKETS + 1)
    found[used], found[-1] = weights, bias
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), threshold: float = 0.5,
               weights: np.ndarray | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``risk`` and ``verdict`` (``allow`` or ``block``).

    ``pages`` has ``url``. The longest fitting rule decides; without one the
    model blocks from a ``risk`` of ``threshold`` up. A null address, or one
    without ``://``, has an empty host and path and is judged by the bias.
    Existing columns with these names are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_url_model() if weights is None else weights)

    def risk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bucket, value = _features(batch["host"].to_pylist(), batch["path"].to_pylist())
            sums = np.bincount(row, shared.value[bucket] * value, batch.num_rows) + shared.value[-1]
            at = batch.schema.get_field_index("risk")
            yield batch.set_column(at, batch.schema.field(at), pa.array(1 / (1 + np.exp(-sums))))

    host, path = split_url(F.col("url"))
    split = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host, "path": path, "risk": F.lit(None).cast("double")})
    judged = split.mapInArrow(risk, split.schema)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(
        verdict, F.when(F.col("risk") >= threshold, "block").otherwise("allow"))})

"""Address parts, rules, and the model on addresses it has not seen."""

from clientele.llm.url_filter import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "com", "/fr/")]


def test_parts_rules_and_model(spark):
    urls = {
        "https://WWW.Example.ORG/es/1?x=/2": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en#://": ("example.org", "/en", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://free-casino-bets.test/fr/": ("free-casino-bets.test", "/fr/", None, "block"),
        "https://m.village-school.test/en/12": ("m.village-school.test", "/en/12", None, "allow"),
        "http://a.com?u=/fr/": ("a.com", "", None, "allow"),
        "no scheme/fr/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "x://\né/" + "long/" * 20000: ("\né", "/" + "long/" * 20000, None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert found == urls
    assert judge_urls(pages.limit(0), RULES).collect() == []


# Addresses made up for the test; no name stands in the table that the model learns from.
BLOCKED = """grand-casino.com/en/1 royalbets.net/fr/2 pokernight.org/en/2 mega-jackpots.com/ pillstore.net/buy buyviagraonline.com/
adultzone.com/en/3 nude-celebs.net/a movie-torrents.org/x keygens.com/ payday-loan.co.uk/apply adservers.net/c trackers.com/p luckylottery.com/
escortservice.net/ steroids-uk.com/ bingo-hall.org/en/5 sportsbetting.com/odds spamlists.net/ banneradverts.com/ casinohotelvegas.com/
real-poker.net/de/4 crackedgames.com/ pornhub-like.net/de/1 www.cialis-store.com/en/7""".split()
ALLOWED_STEMS = """woodland bookshop alphabetical advice timetable lantern orchestra embroidery scouts allotment dentists documents villagehall
tractor sussexchurch mushrooms harbour pottery theorem violin goldsmith meadow rainfall voting kindergarten""".split()


def test_unseen_names_are_told_apart(spark):
    allowed = [f"{a}{b}.{end}/en/{len(a)}" for a in ALLOWED_STEMS for b, end in (("", "org"), ("-guide", "com"), ("-north", "net"), ("3", "co.uk"))]
    pages = spark.createDataFrame([(f"https://{u}", u in BLOCKED) for u in BLOCKED + allowed], "url string, bad boolean")
    blocked = [r.bad for r in judge_urls(pages).where("verdict = 'block'").collect()]
    assert sum(blocked) >= 0.9 * len(BLOCKED) and len(blocked) - sum(blocked) <= 0.01 * len(allowed)

"""Every stage on a small table with one planted case each and odd rows beside them."""

import random

import corpus_pipeline

WORDS = "river stone garden window letter market silver morning travel engine harvest music winter bridge paper".split()
INSULTS = "grobnik snarfle blecher"  # made up for the test


def write_tables(spark, folder):
    chance = random.Random(4)
    prose = lambda n: " ".join(chance.choice(WORDS) + str(chance.randint(0, 99)) * (chance.random() < 0.5) for _ in range(n))
    rows = [(i, prose(40)) for i in range(300)]
    rows = [(i, f"{INSULTS} {t} {INSULTS}" if i % 4 == 0 else t) for i, t in rows]
    passage, original = prose(15), prose(120)
    rows += [(1001, original), (1002, original + " end"), (1003, f"before this {passage} after that"), (1004, passage),
             (1005, "write to someone@mail.example today please"), (1006, None), (1007, ""), (1008, "long " * 50000),
             (None, "a text without an id"), (1009, "comes twice"), (1009, "comes twice")]
    schema = "doc_id long, text string, n_chars int, spans string, score string"
    spark.createDataFrame([(i, t, len(t or ""), "s", None) for i, t in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None), (None, "")], "item_id string, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return passage


def test_every_stage_decides_and_keeps_the_rest(spark, tmp_path):
    passage = write_tables(spark, tmp_path)
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: sorted((r.doc_id for r in rows if r.doc_id is not None)) for name, rows in left.items()}
    clean = [i for i in range(300) if i % 4]
    assert ids["toxicity"] == clean + [*range(1001, 1010), 1009]
    assert ids["near_duplicates"] == clean + [i for i in range(1001, 1010) if i != 1002]
    assert ids["benchmark_passages"] == clean + [i for i in range(1001, 1010) if i not in (1002, 1004)]
    texts = {r.doc_id: r.text for r in left["personal_data"]}
    assert len(left["personal_data"]) == len(left["benchmark_passages"]) and None in texts
    assert passage not in texts[1003] and texts[1003].startswith("before this ") and texts[1003].endswith(" after that")
    assert texts[1005] == "write to [private] today please" and texts[1006] is None and texts[1007] == ""
    assert all(r.n_chars == len(r.text) for r in left["personal_data"] if r.text is not None)
    assert {r.doc_id for r in left["packing"]} == set(texts)
    assert sum(r.doc_id == 1008 for r in left["packing"]) > 1


def test_empty_tables(spark, tmp_path):
    write_tables(spark, f"{tmp_path}/full")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/full/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

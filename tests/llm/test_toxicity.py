"""Toxicity on held-out texts and on misspellings. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from clientele.llm.toxicity import ToxicityModel, score_toxicity, training_rows

RUDE = ["stupid", "moron", "loser", "pathetic"]


def texts(n, seed, rude=RUDE):
    chance = random.Random(seed)
    plain = ["".join(chance.choice(["an", "the", "ing", "or", "st", "re"]) for _ in range(3)) for _ in range(80)]
    rows = []
    for i in range(n):
        words, toxic = [chance.choice(plain) for _ in range(chance.choice([20, 60, 300]))], i % 5 == 0
        if toxic:
            for _ in range(1 + len(words) // 30):
                words[chance.randrange(len(words))] = chance.choice(rude)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_and_misspellings(spark):
    train = texts(800, 1)
    model = ToxicityModel.train([t for _, t, _ in train], [y for _, _, y in train])
    for rude, least in ((RUDE, 0.97), (["stupidd", "morron", "looser", "patheticc"], 0.9)):
        rows = texts(200, 2, rude) + [(900, None, 0), (901, "", 0), (902, "!!", 0)]
        docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, score string")
        found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
        assert sum(found[i].predicted == y for i, _, y in rows) >= least * len(rows)
        assert all(0 <= r.score <= 1 for r in found.values()) and found[900].score == found[901].score


def test_training_rows_and_single_label(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (4, 0), (4, 0), (None, 1)], "doc_id long, toxic int")
    rows = training_rows(docs, labels, F.col("doc_id") != 9)
    assert rows.values.tolist() == [[1, "a", 0], [4, "d", 0]]
    model = ToxicityModel.train(rows["text"].tolist(), rows["toxic"].tolist())
    assert score_toxicity(docs, model).where("predicted = 1").count() == 0
    assert not ToxicityModel.train([], []).vectors.any()

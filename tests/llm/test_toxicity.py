"""Toxicity scores on texts made up for the test, with held-out rows."""

import random

from fitspark.llm import toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("BL0RG blоrg, blörg! ｂlorg") == ["biorg"] * 4
    assert toxicity.fold("gr​umph GRUMPH") == ["grumph"] * 2
    assert toxicity.fold(None) == toxicity.fold(" .!\n") == []


def made_up(seed, n):
    """Invented texts: toxic ones hold 'blorgen' forms or 'snarf', clean ones 'snarf fish'."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        toxic = int(i % 4 == 0)
        for _ in range(1 + len(text) // 20):
            at = rng.randrange(len(text))
            if toxic:
                text[at] = rng.choice(["blorgen", "Blorgens", "bl0rgenish", "snarf", "snаrf"])
            elif i % 9 == 0:
                text[at : at + 1] = ["snarf", "fish"]
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    schema = "doc_id long, text string, toxic int"
    rows = made_up(1, 1200)
    train = spark.createDataFrame(rows[:800] + [(1, None, 1), (2, "", 0), (3, "x", None)], schema)
    lexicon = toxicity.learn_lexicon(train)
    assert " biorgen" in lexicon.terms
    assert " snarf fish " in lexicon.exceptions
    odd = [(-1, None, 0), (-2, "", 0), (-3, "clean " * 50_000, 0)]
    test = spark.createDataFrame(rows[800:] + odd + rows[-1:], schema)
    scores = toxicity.score_toxicity(test.withColumn("score", test.toxic), lexicon).collect()
    label = {r[0]: r[2] for r in rows[800:] + odd}
    assert len(scores) == 404 and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.5) == label[r.doc_id] for r in scores) >= 0.98 * 404
    kept = toxicity.remove_toxic(test, lexicon)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scores if r.score < 0.5}


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "any text", 0)], "doc_id long, text string, toxic int")
    for labelled in (docs, docs.limit(0)):
        lexicon = toxicity.learn_lexicon(labelled)
        assert lexicon.terms == {}
        assert toxicity.score_toxicity(docs, lexicon).first().score == 0
    assert toxicity.score_toxicity(docs.limit(0), lexicon).count() == 0

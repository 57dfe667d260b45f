"""Mixes against their targets and against hand-worked shares."""

import random

import pytest

from fitspark.llm import mixing


def test_targets_reshare_what_full_sources_cannot_give():
    # Weights 5, 2, 1, 5 over "a", "b", "é", NULL: "a" is full at 20, and then "é" at 180.
    sizes = [(None, 600), ("b", 300), ("a", 10), ("é", 90)]
    targets = mixing.weighted_targets(sizes)
    assert targets["a"] == 20
    assert targets["é"] == 180
    assert targets["b"] == pytest.approx(1300 * 2 / 7)
    assert targets[None] == pytest.approx(1300 * 5 / 7)
    assert sum(targets.values()) == pytest.approx(1500)
    assert mixing.weighted_targets([("a", 0), ("b", 0)]) == {"a": 0, "b": 0}
    assert mixing.weighted_targets([]) == {}


def test_rates_meet_two_sets_of_targets(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), rng.choice(["en", None]), rng.randint(1, 90)) for _ in range(500)]
    docs = spark.createDataFrame(rows, "source string, lang string, size int")
    total = sum(r[2] for r in rows)
    targets = {
        "source": {"x": total * 0.4, "y": total * 0.3, "z": total * 0.1},
        "lang": {"en": total * 0.5, None: total * 0.3},
    }
    rated = mixing.balanced_rates(docs, targets).collect()
    for column, wanted in targets.items():
        for value, words in wanted.items():
            got = sum(r["size"] * r["rate"] for r in rated if r[column] == value)
            assert got == pytest.approx(words, rel=1e-4)
    assert len({round(r["rate"], 6) for r in rated}) == 6


def test_taken_words_come_near_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROUNDING_GROUP", 100)
    rng = random.Random(4)
    rows = [
        (i, " ".join(["w"] * int(5 * rng.paretovariate(1.5))), rng.choice(["a", "b", "c", None, "d"]), 1)
        for i in range(600)
    ]
    rows += [(900, None, "a", 0), (901, "", None, 0), (902, " \n", "b", 0), (None, "x", "b", 0)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    copies = mixing.mix_copies(docs).collect()
    assert sum(r.repeats for r in copies) == len(rows)
    assert {r.copies for r in copies} <= {0, 1, 2}
    for source in ("a", "b", "c", "d", None):
        own = [r for r in copies if r.source == source]
        taken = sum(r["size"] * r.repeats * r.copies for r in own)
        assert taken == pytest.approx(own[0].target, abs=0.02 * own[0].source_size + 2)

    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.repeats * r.copies for r in copies)
    again = mixing.mix_copies(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, copies))
    assert mixing.mix_copies(docs.limit(0)).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_one_very_long_text_changes_all_others_alike(spark):
    rows = [(i, "four words of text", "a") for i in range(7000)] + [(7000, "w " * 20_000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mixing.mix_copies(docs, share=0.6).collect()}
    assert len(copies) == len(rows)
    # 28,800 words are wanted: the long text and 2,200 of the others, from everywhere.
    others = [copies[i] for i in range(7000)]
    assert copies[7000] == 1
    assert sum(others) == pytest.approx(2200, abs=5)
    assert all(sum(others[i : i + 700]) == pytest.approx(220, abs=25) for i in range(0, 7000, 700))


def test_large_ids_and_clashing_columns_survive(spark):
    first = 2**53 + 1
    rows = [(first + 2 * i, "some words", "a", i, 1, 2, "x") for i in range(40)] + [(None, "more", "a", 0, 1, 2, "x")]
    columns = "mix_id long, mix_size int, copies int, row string"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {columns}")
    mixed = mixing.mix(docs, share=1.0)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect(), key=str) == sorted(docs.collect(), key=str)

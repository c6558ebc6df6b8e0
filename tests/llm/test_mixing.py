"""Targets by hand, and mixes that meet them whatever the partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from visitlens.llm import mixing


def test_targets_are_cut_and_shared_again():
    assert mixing.source_targets([400, 200, 200]) == [500, 200, 100]
    # The first would get 5/8 of 800 but may have 30; the rest is shared 2 to 1.
    assert mixing.source_targets([10, 390, 400]) == pytest.approx([30, 770 * 2 / 3, 770 / 3])
    assert mixing.source_targets([0, 0]) == [0, 0]
    assert mixing.source_targets([]) == []


def test_moves_keep_words_and_number_and_favour_nobody():
    """Both outcomes of a move keep the sums; weighted by their chances they give the old probabilities."""
    rng = random.Random(8)
    for _ in range(300):
        sizes = [rng.choice([0, 1, 1, 7, 300]) for _ in range(3)]
        chances = [rng.uniform(0.01, 0.99) for _ in range(3)]
        ends = []
        for luck in (0.0, 1.0):
            units = [[p, s, luck, None] for p, s in zip(chances, sizes, strict=True)]
            mixing._move(units)
            after = [u[0] for u in units]
            assert min(after) >= 0 and max(after) <= 1 and (0 in after or 1 in after)
            assert sum(after) == pytest.approx(sum(chances), abs=1e-6)
            assert sum(p * s for p, s in zip(after, sizes, strict=True)) == pytest.approx(sum(p * s for p, s in zip(chances, sizes, strict=True)), abs=1e-5)
            ends.append(after)
        # The chance of the first outcome is where luck switches from one to the other.
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            units = [[p, s, middle, None] for p, s in zip(chances, sizes, strict=True)]
            mixing._move(units)
            low, high = (middle, high) if [u[0] for u in units] == ends[0] else (low, middle)
        assert [low * a + (1 - low) * b for a, b in zip(*ends, strict=True)] == pytest.approx(chances, abs=1e-6)


def documents(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 4) for _ in range(rng.choice([1, 5, 30, 300]))), rng.choice(["a", "a", "a", "a", "b", "é", "z", None])) for i in range(3000)]
    rows += [(1, "same row", "a")] * 5 + [(None, "no id", "b"), (5000, None, "b"), (5001, "", None), (5002, " \n", "only blank")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL", 100)
    docs = documents(spark)
    mix = mixing.mix_sources(docs.repartition(3)).toPandas()
    assert len(mix) == docs.count() and mix.copies.between(0, 3).all()
    longest = mix["size"].max()
    for _, group in mix.groupby("source_size"):
        assert abs((group["size"] * group.copies).sum() - group.target.iloc[0]) <= longest
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    key = ["id", "key_a", "copies"]
    assert mix[key].sort_values(key).values.tolist().__repr__() == again[key].sort_values(key).values.tolist().__repr__()


def test_taken_documents_keep_their_columns(spark):
    docs = documents(spark).withColumn("size", F.lit("own")).withColumn("key_a", F.lit(1))
    taken = mixing.take_mix(docs)
    assert taken.columns == [*docs.columns, "copies"]
    got = taken.toPandas()
    assert set(got["size"]) == {"own"} and (got.copies > 0).all()
    words = mixing.mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert got.copies.sum() == words


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    assert mixing.mix_sources(docs).count() == 0
    assert mixing.take_mix(docs).count() == 0

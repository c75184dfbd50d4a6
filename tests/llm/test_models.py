"""Classifiers and neighbour search on data made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlab.llm import nearest, quality, toxicity
from churnlab.llm.training_text import held_out


@pytest.fixture(scope="module")
def labelled(spark):
    """Sentences of made-up words; every fourth text holds one bad word, every fifth shouts."""
    rng = np.random.default_rng(7)
    docs, labels = [], []
    for i in range(1200):
        words = [f"{'abcdefgh'[a]}o{'klmnrst'[b]}i" for a, b in zip(rng.integers(0, 8, 30), rng.integers(0, 7, 30))]
        if i % 4 == 0:
            words[int(rng.integers(0, 30))] = "badwurd" + "aeiou"[i % 5]
        text = ". ".join(" ".join(words[j: j + 6]) for j in range(0, 30, 6)) + "."
        docs.append((i, text.upper() + "!!" if i % 5 == 0 else text, 1.0))
        labels.append((i, int(i % 5 != 0), int(i % 4 == 0)))
    docs += [(5000, None, 1.0), (5001, "", 1.0), (5002, " \n", 1.0), (None, "x", 1.0), (5003, "dolor. " * 40_000, 1.0), (1, docs[1][1], 1.0)]
    labels += [(5000, None, None), (None, 1, 1), (5001, 1, 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_toxicity_is_learned_and_located(labelled):
    docs, labels = labelled
    rows = toxicity.score_toxicity(docs, labels, held_out(5, 0)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    test = [r for r in rows if r.held_out and r.doc_id < 1200]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in test]) > 0.97
    found = [r for r in test if r.predicted]
    assert np.mean([all("badwurd" in s.sentence.lower() for s in r.offending) for r in found if r.offending]) > 0.95
    assert {r.score for r in rows if r.doc_id in (5000, 5001, 5002)} == {0.0}


def test_quality_is_learned(labelled):
    docs, labels = labelled
    rows = quality.score_quality(docs, labels, held_out(4, 2)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == (r.doc_id % 5 != 0) for r in rows if r.held_out and r.doc_id < 1200]) > 0.97
    kept = quality.keep_good_quality(docs, labels, held_out(4, 2))
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in rows)


def test_classifiers_without_rows_or_labels(labelled):
    docs, labels = labelled
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == quality.score_quality(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality.score_quality(docs.limit(9), labels.limit(0)).collect()} == {0.5}


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    weights = np.random.default_rng(3).normal(size=1 << quality.BUCKET_BITS).astype(np.float32)
    model = quality.QualityModel(weights, 0.0)
    texts = ["lorem", "a", "", None, "ipsum dolor", "é", "ab", "lorem", "sit amet", "x"]
    together = model.score(pa.array(texts))
    assert together == pytest.approx([model.score(pa.array([t], pa.string()))[0] for t in texts])


def test_quality_filter_keeps_all_where_nothing_was_learned(labelled):
    docs, labels = labelled
    for usable in (labels.limit(0), labels.filter("quality = 1"), labels.filter("quality = 0")):
        assert quality.keep_good_quality(docs, usable).count() == docs.count()


def by_hand(rows, k):
    out = {}
    for q, x in rows:
        if q % 20 == 0:
            out[q] = [i for _, i in sorted((-float(np.dot(x, y)), i) for i, y in rows if i != q)[:k]]
    return out


def test_neighbours_reach_the_recall(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] + rng.normal(size=32)).astype(np.float32).tolist()) for i in range(3000)]
    odd = [(9000, None), (9020, [0.0] * 32), (9040, [float("nan")] * 32), (9060, [None] * 32), (9080, [1.0]), (None, [1.0] * 32), (9100, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    monkeypatch.setattr(nearest, "BLOCK", 1000)
    found = {}
    for r in nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
        assert r.score == pytest.approx(float(np.dot(np.array(rows[r.query_id][1]), np.array(rows[r.vec_id][1]))))
    true = by_hand([(i, np.array(x)) for i, x in rows], 20)
    assert found.keys() == true.keys()
    assert np.mean([len(set(found[q]) & set(true[q])) / 20 for q in true]) >= 0.9


def test_few_and_equal_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(30)], "vec_id long, embedding array<float>")
    got = [(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(same, F.col("vec_id") % 20 == 0, k=3).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1), (0, 2), (0, 3), (20, 0), (20, 1), (20, 2)]
    assert nearest.nearest_neighbours(same.limit(2), F.col("vec_id") == 0).count() <= 1
    assert nearest.nearest_neighbours(same.limit(0), F.col("vec_id") == 0).count() == 0


def test_multi_index_finds_every_code_in_the_radius():
    words = np.random.default_rng(9).integers(0, 1 << 16, (500, 4)).astype(np.uint16)
    index = nearest.MultiIndex(words)
    for radius in (0, 20, 28, 64):
        distance = np.bitwise_count(words ^ words[3]).sum(axis=1)
        assert index.within(words[3], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_long_texts_are_judged_by_all_of_their_words(labelled):
    docs, labels = labelled
    rows = docs.join(labels, "doc_id").filter("doc_id < 1200 and quality is not null").orderBy("doc_id").toArrow()
    texts, column = rows["text"].combine_chunks(), lambda name: rows[name].to_numpy().astype(float)
    model = toxicity.train_toxicity(texts, column("toxic"))
    unseen = "Quiet zebras juggle xylophones. "  # words that no training text holds
    clean, bad = model.score(pa.array([unseen * 3000, unseen * 3000 + "This is badwurda badwurde."]))[0]
    assert clean < 0.1 and bad > 0.5
    assert toxicity.train_toxicity(texts.slice(0, 0), np.zeros(0)).score(pa.array([unseen * 3000]))[0] == [0.0]

    # The only sign of quality stands behind 400 words that tell nothing.
    rng = np.random.default_rng(17)
    plain = [" ".join(f"w{x}" for x in rng.integers(0, 50, 400)) for _ in range(400)]
    told = np.arange(400) % 2
    with_sign = lambda texts: pa.array([t + (" thanks" if y else " junk") * 8 for t, y in zip(texts, told)])
    score = quality.train_quality(with_sign(plain), told, epochs=20).score(with_sign(plain[::-1]))
    assert np.mean((score > 0.5) == told) > 0.95

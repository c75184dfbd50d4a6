"""Near-duplicates by sketches against all pairs, on texts made up for these tests."""

import numpy as np
import pytest

from churnlab.llm import near_dedup, similar_groups
from tests.llm.test_jaccard import brute_force, made_up_texts


@pytest.mark.parametrize("width,percent,block", [(5, 85, 1000), (5, 80, 7)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(similar_groups, "BLOCK", block)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int").repartition(4)
    got = sorted(map(tuple, near_dedup.find_near_duplicates(docs, width, percent).collect()))
    assert got == [(*r, r[0] == r[2]) for r in brute_force(rows, width, percent)]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "d"), (5, "A b c"), (6, "")], "doc_id long, text string")
    got = sorted(map(tuple, near_dedup.find_near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(3, 1, 3, True), (3, 1, 3, True), (None, 1, 3, False), (None, 1, None, True), (5, 1, 3, False), (6, 0, 6, True)], key=repr)
    assert near_dedup.find_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_fill_up_and_agree_as_often_as_sets():
    rng = np.random.default_rng(21)
    for n in (1, 3, 40, 2000):
        sets, shares = [], []
        for _ in range(150):
            both = rng.integers(0, 1 << 63, 4 * n).astype(np.uint64)
            sets += [np.unique(both[: 3 * n]), np.unique(both[n:])]  # half of the union is in both
        sketches = near_dedup.sketch_sets(sets, 64)
        assert (sketches < np.iinfo(np.uint64).max).all()
        shares = (sketches[::2] == sketches[1::2]).mean(axis=1)
        assert abs(shares.mean() - 0.5) < 0.03 and shares.std() < 1.3 * (0.25 / 64) ** 0.5


def test_sketch_of_a_set_does_not_depend_on_its_neighbours():
    sets = [np.arange(n, dtype=np.uint64) for n in (1, 500, 2)]
    together = near_dedup.sketch_sets(sets, 60)
    assert all((near_dedup.sketch_sets([s], 60)[0] == row).all() for s, row in zip(sets, together))

"""Mixing and packing on small tables made up for these tests."""

from collections import defaultdict

import numpy as np
import pytest

from churnlab.llm import mixing, packing


def test_budget_shares_stop_at_the_cap():
    assert mixing.share_budget([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.share_budget([10, 1000, 0], [3, 1, 2], 1515, 2) == pytest.approx([20, 1495, 0])
    assert mixing.share_budget([], [], 0, 2) == []


def test_knapsack_finds_the_best_sum():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = np.unique(rng.integers(2, 40, 5))
        free = rng.integers(0, 4, len(lengths))
        budget = int(rng.integers(1, 120))
        sums = {0}
        for length, n in zip(lengths, free):
            sums = {s + k * int(length) for s in sums for k in range(n + 1)}
        taken = mixing.fill_exactly(lengths, free, budget)
        assert (taken <= free).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 60)), ["a", "b", None][min(i % 7, 2)]) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, " \n", None), (3002, "w " * 30_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mixing.mix_documents(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(3003))
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mixing.mix_documents(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_drawn_like_others(spark):
    rows = [(i if i % 2 else None, " ".join(["w"] * (1 + i % 7)) + f" {i // 4}", "ab"[i % 3 == 0]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.mix_documents(docs).select("source", "target").distinct().collect()}
    words, nameless = defaultdict(int), 0
    for r in mixing.draw_mix(docs).collect():
        words[r.source] += len(r.text.split())
        nameless += r.doc_id is None
    assert nameless > 0 and words == {source: round(target) for source, target in targets.items()}


def test_packing_keeps_every_word_once(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(n), 1) for i, n in enumerate(rng.integers(0, 900, 800))] + [(900, None, 1), (901, "w " * 20_001, 1), (901, "w", 1), (None, "w w", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = packing.pack_documents(docs).collect()
    assert sum(p.length for p in pieces) == sum((r[1] or "").count("w") for r in rows)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id, p.capacity].append((p.position, p.length))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), spans in sequences.items():
        at = 0
        for position, length in sorted(spans):
            assert position == at
            at += length
        assert capacity == min(c for c in packing.CAPACITIES if c >= at)
    assert sum(p.length for p in pieces) / sum(c for _, c in sequences) > 0.97
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = spark.createDataFrame([(None, "w w w")] * 2_000, "doc_id long, text string")
    groups = defaultdict(int)
    for p in packing.pack_documents(docs).collect():
        groups[p.sequence_id >> 32] += 1
    assert sum(groups.values()) == 2_000 and len(groups) == 21 and max(groups.values()) < 200


def test_costs_choose_the_sequence_length():
    lengths = np.full(64, 256)
    per_slot = packing.pack_lengths(lengths)[2]
    per_sequence = packing.pack_lengths(lengths, cost=lambda c: 1.0)[2]
    assert set(per_slot) == {256} and set(per_sequence) == {4096}

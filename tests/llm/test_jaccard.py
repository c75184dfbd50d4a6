"""The similarity join against all pairs, on texts made up for these tests."""

import numpy as np
import pytest

from churnlab.llm import jaccard_join, similar_groups
from churnlab.llm.components import connected_components


def brute_force(rows, width, percent):
    """Set size and component of every text, from all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[i: i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    label = [i for i, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def made_up_texts():
    """Chains of ever more edited copies, a passage shared by unrelated texts, short texts, blanks."""
    rng = np.random.default_rng(5)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 3000, n)]
    passage, texts = words(40), []
    for _ in range(25):
        text = words(int(rng.integers(4, 120)))
        for _ in range(int(rng.integers(1, 9))):
            texts.append(" ".join(text))
            text = list(text)
            for at in rng.integers(0, len(text), int(rng.integers(1, 3))):
                text[at] = "edited" + str(rng.integers(0, 99))
    texts += [" ".join(words(int(rng.integers(0, 15))) + passage + words(int(rng.integers(0, 15)))) for _ in range(50)]
    texts += ["a b", "A  b", "b a", "", None, " \n", "x", "X", "x y z", "one two three four", "long " * 30_000]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]


@pytest.mark.parametrize("width,percent,block", [(4, 85, 1000), (5, 80, 1000), (3, 60, 7)])
def test_join_equals_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(similar_groups, "BLOCK", block)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int").repartition(4)
    got = sorted(map(tuple, jaccard_join.join_similar(docs, width, percent).collect()))
    assert got == brute_force(rows, width, percent)


def test_sketches_never_exclude_a_link():
    rng = np.random.default_rng(6)
    sets = []
    for n in rng.integers(1, 300, 60):
        base = rng.integers(0, 1 << 63, n).astype(np.uint64)
        sets += [np.unique(base), np.unique(np.append(base[n // 12:], rng.integers(0, 1 << 63, n // 15).astype(np.uint64)))]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    groups = jaccard_join.may_link(np.array([len(s) for s in sets]), [jaccard_join.sketch_set(s) for s in sets],
                                   np.arange(len(sets)), np.ones(len(sets), bool), 80)
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if near(sets[i], sets[j])]
    assert len(linked) > 25 and all(groups[i] == groups[j] for i, j in linked)
    assert len(np.unique(groups)) > 40


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "d"), (5, "A b c")], "doc_id long, text string")
    got = sorted(map(tuple, jaccard_join.join_similar(docs).collect()), key=repr)
    assert got == sorted([(3, 1, 3), (3, 1, 3), (None, 1, 3), (None, 1, None), (5, 1, 3)], key=repr)
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}

"""Periodic runs against a search over all stretches, on texts made up for these tests."""

import hashlib

import numpy as np

from churnlab.llm import periodic_runs
from churnlab.llm.grammar import common_extension, recompress


def runs_by_hand(words, exponent, least_length):
    """Every period of every place, extended word by word."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least_length, exponent * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def fold_by_hand(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = np.random.default_rng(11)
    texts = ["", None, " \n\t", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "ü " * 5000, "x y " * 20 + "x  \n y z " * 9, "long\x1cword " * 7]
    for i in range(300):
        words = [f"w{x}" for x in rng.integers(0, int(rng.integers(1, 40)), int(rng.integers(1, 90)))]
        for _ in range(int(rng.integers(0, 3))):
            at, q = int(rng.integers(0, len(words))), int(rng.integers(1, 9))
            words[at:at] = (words[at: at + q] * 9)[: int(rng.integers(q, 8 * q + 1))]
        texts.append("  ".join(words) if i % 2 else " ".join(words) + "\n")
    return texts


def test_runs_equal_the_search_by_hand(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for exponent, least in ((4, 6), (3, 3)):
        folded = periodic_runs.fold_periodic_runs(docs, exponent, least)
        got = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed) for r in folded.collect()}
        assert got.keys() == set(range(len(texts)))
        for i, text in enumerate(texts):
            words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
            runs = runs_by_hand(words, exponent, least)
            assert got[i] == (runs, fold_by_hand(words, runs)), text


def test_summary_of_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 7 + "d " * 7), (2, None), (2, None)], "doc_id long, text string")
    first, *rest = sorted(periodic_runs.summarise_runs(periodic_runs.fold_periodic_runs(docs)).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 3, 8, 7, 1, 7000, digest("0,8,2\n8,7,1\n15,7,1\n"), digest("a b c d"))
    assert [tuple(r) for r in rest] == [(2, 0, None, None, None, None, digest(""), digest(""))] * 2
    assert periodic_runs.fold_periodic_runs(docs.limit(0)).count() == 0


def test_extensions_equal_comparing_symbol_by_symbol():
    rng = np.random.default_rng(12)
    for kinds in (1, 2, 3, 9):
        symbols = np.append(np.tile(rng.integers(0, kinds, 37), 9), [10])
        levels = recompress(symbols)
        i, j = np.array([(a, b) for a in range(0, 333, 7) for b in range(0, 333, 5) if a != b]).T
        want = [next(n for n in range(400) if symbols[a + n] != symbols[b + n]) for a, b in zip(i, j)]
        assert common_extension(levels, i, j).tolist() == want

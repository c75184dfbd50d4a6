"""Find words that repeat periodically in each text, and fold every such run to its first period.

A run of period q and at least e periods meets the grid of every (e - 2) q-th
word, where words one and two periods on are the same. Grid points that pass
this test are extended both ways by the longest common extensions of a
run-length grammar, which gives the runs exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.grammar import common_extension, recompress
from churnlab.llm.text_arrays import span_hashes, text_slices, word_spans
from churnlab.session import ship_package

# Grid points tested at a time.
GRID_POINTS = 1 << 21

RUNS = "array<struct<start: long, length: long, period: long>>"


def grid_candidates(symbols: np.ndarray, texts: np.ndarray, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run of ``exponent`` periods or more may be.

    ``texts`` has the first place of each text, and the end. Each such run gives at least one of them.
    """
    sizes = np.diff(texts)
    periods = sizes // exponent
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[text] - 1 - 2 * period) // ((exponent - 2) * period) + 1
    total = np.cumsum(points)
    a = 0
    while a < len(text):
        b = max(a + 1, int(np.searchsorted(total, total[a] - points[a] + GRID_POINTS, side="right")))
        n, q = points[a:b], np.repeat(period[a:b], points[a:b])
        at = np.repeat(texts[text[a:b]], n) + (np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n)) * (exponent - 2) * q
        same = symbols[at] == symbols[at + q]
        at, q = at[same], q[same]
        same = (symbols[at] == symbols[at + 2 * q]) & (symbols[at + 1] == symbols[at + 1 + q])
        yield at[same], q[same]
        a = b


def maximal_runs(words: list[list[bytes]], exponent: int, least_length: int) -> list[np.ndarray]:
    """Runs of each text, given as its words: rows of start, length and period by start, then period."""
    numbers: dict[bytes, int] = {}
    ends = len(words) + 1  # each text stands between symbols of its own, numbered from 0
    symbols, texts = [0], []
    for i, text in enumerate(words):
        texts.append(len(symbols))
        symbols += [ends + numbers.setdefault(w, len(numbers)) for w in text]
        symbols.append(i + 1)
    symbols, texts = np.array(symbols), np.array(texts)
    levels = recompress(symbols)
    mirrored = [level.reverse() for level in levels]
    found = [np.zeros((0, 3), dtype=np.int64)]
    # A symbol between two texts belongs to the first of them here; no run holds it.
    for at, period in grid_candidates(symbols, np.append(texts, len(symbols)), exponent):
        after = common_extension(levels, at, at + period)
        before = common_extension(mirrored, len(symbols) - at, len(symbols) - at - period)
        length = before + period + after
        whole = length >= np.maximum(least_length, exponent * period)
        found.append(np.unique(np.stack([at - before, length, period], axis=1)[whole], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also repeats with multiples of its smallest period, which comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(texts, runs[:, 0], side="right") - 1
    runs[:, 0] -= texts[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(words))))


def fold_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray,
               dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that aren't ``dropped``, joined by one space: bytes, and where each text begins (and the end)."""
    kept = np.flatnonzero(~dropped)
    last = np.zeros(len(kept), dtype=bool)
    owner = np.searchsorted(texts, kept, side="right")
    last[:-1], last[-1:] = owner[1:] != owner[:-1], True
    change = np.zeros(len(data) + 2, dtype=np.int8)
    change[starts[kept]] += 1
    spaces = ends[kept[~last]]
    change[ends[kept]] -= 1
    stays = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
    stays[spaces] = True
    plain = data.copy()
    plain[spaces] = 32
    return plain[stays], np.append(0, np.cumsum(stays))


def _fold(exponent: int, least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("text")):
                starts, ends, texts = word_spans(data, offsets)
                hashes = span_hashes(data, starts, ends)
                may = [np.searchsorted(texts, at, side="right") - 1 for at, _ in grid_candidates(hashes, texts, exponent)]
                chosen = np.unique(np.concatenate(may)) if may else []
                raw = data.tobytes()
                runs: list[np.ndarray] = [np.zeros((0, 3), dtype=np.int64)] * (len(offsets) - 1)
                if len(chosen):
                    words = [[raw[a:b] for a, b in zip(starts[texts[i]: texts[i + 1]], ends[texts[i]: texts[i + 1]])] for i in chosen]
                    for i, rows in zip(chosen, maximal_runs(words, exponent, least_length)):
                        runs[i] = rows
                depth = np.zeros(len(starts) + 1, dtype=np.int64)
                for i in chosen:
                    start, length, period = runs[i].T
                    np.add.at(depth, texts[i] + start + period, 1)
                    np.add.at(depth, texts[i] + start + length, -1)
                folded, before = fold_texts(data, starts, ends, texts, np.cumsum(depth)[:-1] > 0)
                all_runs = np.concatenate(runs)
                spans = pa.StructArray.from_arrays([pa.array(all_runs[:, c]) for c in range(3)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(offsets) - 1),
                     pa.ListArray.from_arrays(np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32), spans),
                     pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(before[offsets].astype(np.int32)), pa.py_buffer(folded))],
                    names=["doc_id", "runs", "collapsed"])
    return run


def fold_periodic_runs(docs: DataFrame, exponent: int = 4, least_length: int = 6) -> DataFrame:
    """Periodic runs of every text, and the text without their repetitions.

    Reads ``doc_id`` and ``text``. A run is a longest stretch of words whose
    smallest period fits into it at least ``exponent`` times (3 or more), and of
    at least ``least_length`` words. Returns ``doc_id``, ``runs`` (first word from 0, length
    and period, by start, then period) and ``collapsed`` (the words outside runs
    and the first period of each, joined by one space) for every input row,
    repeated ones too. Null and wordless texts have no runs and collapse to an
    empty text. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_fold(exponent, least_length), f"doc_id long, runs {RUNS}, collapsed string")


def summarise_runs(folded: DataFrame) -> DataFrame:
    """One line per text of :func:`fold_periodic_runs`: number of runs, the run of most periods, and digests.

    Of runs with equally many periods the first, then that of the smaller
    period counts; without runs its columns are null. ``runs_sha256`` covers
    ``start,length,period`` lines of all runs, ``collapsed_sha256`` the collapsed text.
    """
    # Ratios are compared exactly, as products.
    best = F.expr("""aggregate(runs, cast(null as struct<start: long, length: long, period: long>), (b, r) ->
        CASE WHEN b IS NULL OR r.length * b.period > b.length * r.period THEN r ELSE b END)""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (folded.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))

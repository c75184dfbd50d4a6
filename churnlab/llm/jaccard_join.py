"""Join documents whose word n-gram sets are nearly equal, through prefix trees.

Two sets of Jaccard similarity t or more share an n-gram among the first
(1 - t) of each, in any order common to all sets. Rare n-grams come first, so
few documents meet. The smaller set of a pair needs only about half as many
leading n-grams as the larger one. Those that meet are brought together, and a task stores
their sets as a prefix tree: sets that begin alike share a path, a search
carries the overlap found so far down that path, and leaves a branch once what
is left can't reach the threshold.

Only documents that may reach the threshold are fetched: a bit sketch of each set
bounds what it can share with the others of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import discard, documents, saved
from churnlab.llm.similar_groups import Comparison, link_groups, name_components, set_identity
from churnlab.llm.text_arrays import word_shingles
from churnlab.session import ship_package

# N-grams that count as common, at most; their order goes to every task.
COMMON_NGRAMS = 1 << 20
# N-grams gathered before a task reports those that several of its texts hold.
GATHERED = 4_000_000


def least_overlap(size: int, percent: int) -> int:
    """Shared n-grams that a set of ``size`` needs with any partner."""
    return -(-size * percent // 100)


def least_overlap_with_larger(size: int, percent: int) -> int:
    """Shared n-grams that a set of ``size`` needs with a partner at least as large."""
    return -(-2 * size * percent // (100 + percent))


def sketch_set(ngrams: np.ndarray) -> bytes:
    """Bit map of a set, at least two bits per n-gram, by the last bits of each hash."""
    marks = np.zeros(1 << max(6, (2 * len(ngrams) - 1).bit_length()), dtype=np.uint8)
    marks[ngrams & np.uint64(len(marks) - 1)] = 1
    return np.packbits(marks).tobytes()


def may_link(sizes: np.ndarray, sketches: list[bytes], labels: np.ndarray, probes: np.ndarray, percent: int) -> np.ndarray:
    """Group sets that may link, going by their sketches; a set without a possible partner is alone.

    Partners have different labels, and one of them is a probe. A bit that only one of two sketches has stands
    for an n-gram that the other set lacks. Partners differ in size by less than half, so their sketches are
    equally long, or one is twice as long. Returns a group number for each set.
    """
    groups = np.arange(len(sizes))
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        bits = np.stack([np.bitwise_or.reduce(np.frombuffer(sketches[i], dtype=np.uint64).reshape(-1, length // 8)) for i in at])
        size, label, probe = sizes[at], labels[at], probes[at]
        for i in range(len(at) - 1):
            lacks = np.bitwise_count(bits[i] & ~bits[i + 1:]).sum(axis=1, dtype=np.int64)
            extra = np.bitwise_count(bits[i + 1:] & ~bits[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(size[i] - lacks, size[i + 1:] - extra)
            fits = ((most * (100 + percent) >= percent * (size[i + 1:] + size[i])) & (label[i + 1:] != label[i])
                    & (probe[i + 1:] | probe[i]))
            joined = np.unique(groups[at[i + 1:][fits]])
            joined = joined[joined != groups[at[i]]]
            if len(joined):
                groups[np.isin(groups, joined)] = groups[at[i]]
    return groups


def link_sets(sets: list[np.ndarray], labels: np.ndarray, probes: np.ndarray, percent: int) -> np.ndarray:
    """Component labels after linking similar sets; smaller labels replace larger ones.

    Only sets marked in ``probes`` search; sets that already share a label aren't compared.
    """
    labels = labels.copy()
    sizes = np.array([len(s) for s in sets])
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # N-grams that most sets hold come first in the tree; those of one set alone can't be shared and are left out.
    rank = np.empty(len(values), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    shared = int((counts > 1).sum())
    paths = [np.sort(p[p < shared]) for p in np.split(rank[places], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    common = [0]  # length of the path shared with the set before
    for a, b in zip(order, order[1:]):
        n = min(len(paths[a]), len(paths[b]))
        differ = paths[a][:n] != paths[b][:n]
        common.append(int(differ.argmax()) if differ.any() else n)
    held = np.zeros(shared, dtype=np.int64)
    for x in np.flatnonzero(probes):
        if (labels == labels[x]).all():
            continue
        held[:] = 0
        held[paths[x]] = 1
        after = len(paths[x]) - np.cumsum(held)  # n-grams of x beyond each place in the order
        needed = least_overlap(sizes[x], percent)
        overlaps = np.zeros(len(held) + 1, dtype=np.int64)  # along the current path
        known, cut = 0, None
        for at, y in enumerate(order):
            known = min(known, common[at])
            if cut is not None:
                if known >= cut:
                    continue
                cut = None
            if labels[y] == labels[x] or sizes[y] * 100 < percent * sizes[x] or sizes[x] * 100 < percent * sizes[y]:
                continue
            rest = paths[y][known:]
            overlaps[known + 1: len(paths[y]) + 1] = overlaps[known] + np.cumsum(held[rest])
            reach = overlaps[known + 1: len(paths[y]) + 1] + after[rest]
            hopeless = reach < needed
            if hopeless.any():
                cut = known + int(hopeless.argmax()) + 1
                known = cut
                continue
            known = len(paths[y])
            if overlaps[known] * (100 + percent) >= percent * (sizes[x] + sizes[y]):
                old, new = max(labels[x], labels[y]), min(labels[x], labels[y])
                labels[labels == old] = new
    return labels


def _describe(width: int):
    """Size and identity of each text's set, and n-grams that several different sets of a task hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        gathered: list[np.ndarray] = []
        n_gathered = 0

        def common() -> pa.RecordBatch:
            ngrams, n = np.unique(np.concatenate(gathered or [np.zeros(0, np.uint64)]), return_counts=True)
            gathered.clear()
            seen.clear()
            often = n > 1
            nothing = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.nulls(len(nothing), pa.binary()),
                                               pa.array(ngrams[often].view(np.int64)), pa.array(n[often])], names=names)

        names = ["doc_id", "size", "set_id", "sketch", "ngram", "held"]
        for batch in batches:
            sizes, ids, sketches = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            for row, ngrams in word_shingles(batch.column("text"), width):
                sizes[row], ids[row] = len(ngrams), set_identity(ngrams)
                sketches.append(sketch_set(ngrams))
                if ids[row] not in seen:
                    seen.add(int(ids[row]))
                    gathered.append(ngrams)
                    n_gathered += len(ngrams)
                if n_gathered > GATHERED:
                    yield common()
                    n_gathered = 0
            nothing = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(ids), pa.array(sketches, pa.binary()), nothing, nothing],
                                             names=names)
        yield common()
    return run


def _leading(width: int, percent: int, order):
    """The n-grams of each text, rare ones first, that a similar text must share one of.

    ``early`` marks those that suffice for partners at least as large, ``common``
    those known to be in several sets.
    """
    def rows(leading: list[np.ndarray], sets: list[tuple[int, int]]) -> pa.RecordBatch:
        lengths, ngrams = [len(x) for x in leading], np.concatenate(leading)
        early = [np.arange(len(x)) <= n - least_overlap_with_larger(n, percent) for x, (_, n) in zip(leading, sets)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ngrams.view(np.int64)), pa.array(np.repeat([i for i, _ in sets], lengths)),
             pa.array(np.repeat([n for _, n in sets], lengths)), pa.array(np.concatenate(early)),
             pa.array(times_held(ngrams) > 0)],
            names=["ngram", "set_id", "size", "early", "common"])

    def times_held(ngrams: np.ndarray) -> np.ndarray:
        common, held = order.value
        if not len(common):
            return np.zeros(len(ngrams), dtype=np.int64)
        at = np.minimum(np.searchsorted(common, ngrams), len(common) - 1)
        return np.where(common[at] == ngrams, held[at], 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sets, leading = [], []
            for _, ngrams in word_shingles(batch.column("text"), width):
                identity = set_identity(ngrams)
                if not len(ngrams) or identity in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(identity)
                ngrams = ngrams[np.argsort(times_held(ngrams), kind="stable")]
                leading.append(ngrams[: len(ngrams) - least_overlap(len(ngrams), percent) + 1])
                sets.append((identity, len(ngrams)))
                if len(sets) >= 2_000:
                    yield rows(leading, sets)
                    sets, leading = [], []
            if sets:
                yield rows(leading, sets)
    return run


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``width``-word n-grams are similar.

    Two documents link when their sets' intersection is at least ``percent``
    hundredths of the union. Reads ``doc_id`` and ``text``. Returns ``doc_id``,
    ``n_shingles`` (set size) and ``component_id`` (the smallest id reachable by
    links), one row per input row. Letters A-Z count as lower-case. A text
    shorter than ``width`` words is one n-gram; a null or wordless text has none
    and links to nothing. Texts of null ids link to others but are never
    a component's name. Ids are taken to be unique; repeated rows get equal
    results. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    described = saved(docs.mapInArrow(_describe(width), "doc_id long, size long, set_id long, sketch binary, ngram long, held long"), "jaccard-sets")
    texts = described.filter("size is not null").select("doc_id", "size", "set_id", "sketch")

    common = saved(described.filter("ngram is not null").groupBy("ngram").agg(F.sum("held").alias("held")), "jaccard-common")
    total = common.agg(F.sum("held")).first()[0] or 0
    often = common.filter(F.col("held") * COMMON_NGRAMS >= total).toPandas()  # at most COMMON_NGRAMS rows
    ngrams, held = often["ngram"].to_numpy(np.int64).view(np.uint64), often["held"].to_numpy(np.int64)
    by_ngram = np.argsort(ngrams)
    order = spark.sparkContext.broadcast((ngrams[by_ngram], held[by_ngram]))

    leading = saved(docs.mapInArrow(_leading(width, percent, order), "ngram long, set_id long, size long, early boolean, common boolean"),
                    "jaccard-leading")
    # Common n-grams are shared for certain. All others are rare enough for a window: in few of GATHERED n-grams at
    # a time does one occur twice.
    group = Window.partitionBy("ngram")
    rare = leading.filter("not common").drop("common").select("*", F.min("set_id").over(group).alias("low"), F.max("set_id").over(group).alias("high"),
                                               F.max("early").over(group).alias("searched"))
    meeting = rare.filter("low < high and searched").drop("low", "high", "searched").union(leading.filter("common").drop("common"))
    # Similar sets differ in size by less than one step, so their steps are equal or next to each other.
    step_width = float(np.log(100 / percent) * 1.001)
    # Sets of one n-gram meet only where their sizes allow a link: in the group of the larger set's step, which
    # smaller sets of the step before join by their early n-grams.
    step = F.floor(F.log("size") / step_width)
    by_size = saved(meeting.select("ngram", "set_id", "size", "early", F.explode(F.when(F.col("early"), F.array(step, step + 1)).otherwise(F.array(step))).alias("step"))
                    .select(F.xxhash64("ngram", "step").alias("group"), "set_id", "size", "early"), "jaccard-meeting")
    discard(leading, common)
    return name_components(texts, link_groups(docs, texts, by_size, Comparison(width, percent, may_link, link_sets)))


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each component of :func:`join_similar`. Rows without an id stay."""
    dropped = join_similar(docs, width, percent).filter("component_id != doc_id").select("doc_id")
    return docs.join(saved(dropped, "jaccard-dropped"), "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all documents: four-word n-grams, similarity of at least 0.85."""
    return join_similar(documents(spark, base_dir), width=4, percent=85)

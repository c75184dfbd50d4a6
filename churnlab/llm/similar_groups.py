"""Link similar sets that share a group, without forming all pairs of a group.

Groups come from a candidate search: sets that share a rare n-gram, or part of
a sketch. Sets meet twice. First each joins its largest group, which links
nearly all copies. Then every group that still holds several components is
searched whole, so no link within a group is lost. Groups larger than a task's
share are cut into blocks; only sets outside the group's largest component are
compared with all blocks. Sketches decide which texts a task has to fetch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import discard, saved
from churnlab.llm.components import connected_components
from churnlab.llm.text_arrays import mix, word_shingles

# Sets, and n-grams in them, that one task compares at a time.
BLOCK, BLOCK_NGRAMS = 1_000, 1 << 23
# Slots of the filter that keeps unwanted texts from being moved; its size is the most that is sent to every task.
FETCH_SLOTS = 1 << 20


@dataclass
class Comparison:
    """How sets are compared: n-grams of ``width`` words, linked where the intersection is ``percent`` of the union.

    ``may_link`` groups sets by sketches alone: sizes, sketches, labels, probes and percent give a number for each
    set, equal for all that may be linked. ``link`` compares the sets themselves and gives new labels. Partners have
    different labels, and one of them is a probe.
    """

    width: int
    percent: int
    may_link: Callable[[np.ndarray, list[bytes], np.ndarray, np.ndarray, int], np.ndarray]
    link: Callable[[list[np.ndarray], np.ndarray, np.ndarray, int], np.ndarray]


def set_identity(ngrams: np.ndarray) -> int:
    return int(mix(mix(ngrams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(ngrams))).view(np.int64)[0])


def _by_task(work):
    """Apply ``work`` to the rows of each ``task``, which follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
            for a, b in zip(cuts, cuts[1:]):
                if waiting and waiting[0].column("task")[0].as_py() != tasks[a]:
                    yield from work(pa.Table.from_batches(waiting)).to_batches()
                    waiting = []
                waiting.append(batch.slice(a, b - a))
        if waiting:
            yield from work(pa.Table.from_batches(waiting)).to_batches()
    return run


def _linked(docs: DataFrame, tasks: DataFrame, sketches: DataFrame, how: Comparison) -> DataFrame:
    """Edges between labels of similar texts; ``tasks`` has ``task``, ``set_id``, ``label`` and ``probe``."""
    def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return rows["label"].to_numpy(), rows["probe"].to_numpy()

    def choose(rows: pa.Table) -> pa.Table:
        # A group is named by its sets, so equal groups of several tasks become one.
        groups = how.may_link(rows["size"].to_numpy(), rows["sketch"].to_pylist(), *arrays(rows), how.percent)
        _, groups, counts = np.unique(groups, return_inverse=True, return_counts=True)
        names = np.zeros(len(counts), dtype=np.uint64)
        np.add.at(names, groups, mix(rows["first_id"].to_numpy().view(np.uint64) * np.uint64(2) + rows["probe"].to_numpy()))
        rows = rows.set_column(rows.column_names.index("task"), "task", pa.array(names[groups].view(np.int64)))
        return rows.select(["task", "first_id", "label", "probe"]).filter(pa.array(counts[groups] > 1))

    def link(rows: pa.Table) -> pa.Table:
        labels, probes = arrays(rows)
        linked = how.link([s for _, s in word_shingles(rows["text"].combine_chunks(), how.width)], labels, probes, how.percent)
        changed = linked != labels
        return pa.table({"a": labels[changed], "b": linked[changed]})

    gathered = tasks.join(sketches, "set_id").drop("set_id").repartition("task").sortWithinPartitions("task")
    chosen = saved(gathered.mapInArrow(_by_task(choose), "task long, first_id long, label long, probe boolean").distinct(), "similar-chosen")
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FETCH_SLOTS)).alias("slot")
    wanted = docs.select("*", slot("doc_id")).join(F.broadcast(chosen.select(slot("first_id")).distinct()), "slot", "left_semi")
    rows = (wanted.join(chosen, F.col("doc_id") == F.col("first_id")).select("task", "label", "probe", "text")
            .repartition("task").sortWithinPartitions("task"))
    links = saved(rows.mapInArrow(_by_task(link), "a long, b long"), "similar-links")
    discard(chosen)
    return links


def _distinct_groups(members: DataFrame) -> DataFrame:
    """Groups of several sets, at least one of them ``early``; of groups with the same sets one is left."""
    same = ["n", "low", "high", "identity", "largest"]
    return (members.groupBy("group").agg(F.count("*").alias("n"), F.min("set_id").alias("low"), F.max("set_id").alias("high"),
                                         F.sum(F.pmod(F.xxhash64("set_id"), F.lit(1 << 31))).alias("identity"),
                                         F.max("size").alias("largest"), F.max("early").alias("early"))
            .filter("low < high and early").groupBy(*same).agg(F.min("group").alias("group"))
            .select("group", "n", "low", "high", F.greatest(F.lit(2), F.least(F.lit(BLOCK), F.lit(BLOCK_NGRAMS) / F.col("largest"))).alias("block_size")))


def link_groups(docs: DataFrame, described: DataFrame, members: DataFrame, how: Comparison) -> DataFrame:
    """Components of the distinct sets of ``docs``, linked where they are similar and share a group.

    ``docs`` has ``doc_id`` and ``text``, stored ``described`` the ``doc_id``, ``size``, ``set_id`` and ``sketch`` of
    each text, stored ``members`` the sets of each group: ``group``, ``set_id``, ``size`` and ``early``. Returns
    ``set_id`` and ``component``, the smallest id reachable. Sets whose documents all lack an id are left out.
    """
    sets = saved(described.filter("size > 0 and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "size")).alias("s"))
                 .select("set_id", F.col("s.doc_id").alias("first_id"), F.col("s.size").alias("size")), "similar-sets")
    groups = saved(_distinct_groups(members), "similar-groups")
    shared = saved(members.select("group", "set_id").join(groups, "group"), "similar-shared")
    discard(groups)

    # Each set joins its largest group; the two end sets of a group are in all of its blocks and link them.
    home = shared.groupBy("set_id").agg(F.max(F.struct("n", "group", "low", "high", "block_size")).alias("g")).select("set_id", "g.*")
    home = home.withColumn("blocks", F.ceil(F.col("n") / F.col("block_size"))).withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
    home = saved(home.withColumn("task", F.xxhash64("group", "block")).join(sets.select("set_id", "first_id"), "set_id"), "similar-home")
    sketches = saved(described.select("doc_id", "set_id", "size", "sketch")
                     .join(home.select(F.col("first_id"), F.col("set_id").alias("home_id")), (F.col("doc_id") == F.col("first_id")) & (F.col("set_id") == F.col("home_id")))
                     .select("set_id", "first_id", "size", "sketch"), "similar-sketches")
    ends = home.filter("blocks > 1").select("task", F.explode(F.array("low", "high")).alias("set_id")).distinct()
    first = home.select("task", "set_id").union(ends).distinct().join(home.select("set_id", F.col("first_id").alias("label")), "set_id")
    first_links = _linked(docs, first.withColumn("probe", F.lit(True)), sketches, how)
    components = connected_components(first_links)

    # Groups whose sets are neither in one component nor were all compared in one task.
    labelled = home.join(components, F.col("first_id") == F.col("node"), "left").select("set_id", F.coalesce("component", "first_id").alias("label"), "task")
    known = saved(shared.select("group", "set_id", "block_size").join(saved(labelled, "similar-labelled"), "set_id"), "similar-known")
    discard(shared)
    unsettled = (known.groupBy("group").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.min("task").alias("c"), F.max("task").alias("d"))
                 .filter("a < b and c < d").select("group"))
    open_known = saved(known.join(unsettled, "group"), "similar-unsettled")
    discard(known)
    by_label = open_known.groupBy("group", "label", "block_size").agg(F.count("*").alias("n"))
    open_groups = (by_label.groupBy("group", "block_size").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("crowd"))
                   .select("group", F.col("crowd.label").alias("crowd"), F.ceil(F.col("n") / F.col("block_size")).alias("blocks"),
                           F.ceil((F.col("n") - F.col("crowd.n")) / F.col("block_size")).alias("rows")))
    left = open_known.select("group", "set_id", "label").join(saved(open_groups, "similar-open"), "group")
    # A grid of tasks: every set is searched in each row of its block, and those outside the crowd search each block of their row.
    block, row = F.expr("pmod(xxhash64(set_id), blocks)"), F.expr("pmod(xxhash64(set_id, 1), rows)")
    searched = left.select("*", F.explode(F.expr("sequence(0L, rows - 1)")).alias("r")).withColumn("b", block).withColumn("probe", F.lit(False))
    searching = (left.filter("label != crowd").select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("b"))
                 .withColumn("r", row).withColumn("probe", F.lit(True)))
    second = (searched.unionByName(searching).groupBy(F.xxhash64("group", "r", "b").alias("task"), "set_id", "label")
              .agg(F.max("probe").alias("probe")))
    second_links = _linked(docs, second, sketches, how)
    discard(open_known, sketches)

    final = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second_links))
    return saved(sets.join(final, F.col("first_id") == F.col("node"), "left").select("set_id", F.coalesce("component", "first_id").alias("component")),
                 "similar-components")


def name_components(described: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every text; one without n-grams or partners is its own component."""
    named = components.withColumnRenamed("set_id", "named_id")
    return (described.join(named, (F.col("set_id") == F.col("named_id")) & (F.col("size") > 0), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))

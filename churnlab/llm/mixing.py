"""Mix sources to target sizes by fitting whole documents to each source's budget.

A source's documents are counted by exact length. Each length first gives the
same share of its documents; what is left of the budget is then filled
exactly, where possible, by a bounded-knapsack search over the lengths still
free. Last, the documents themselves are chosen, by a seeded order within
their length. Only counts by length reach the search, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import discard, documents, saved, word_count
from churnlab.session import ship_package

# Words of budget that the exact search fills; larger remainders are first cut by whole documents.
SEARCH_WORDS = 65_536
# Documents of one source and length that are ordered together.
ORDERED_TOGETHER = 1_000
# Columns added to the documents while they are mixed.
SIZE, TICKET, USES = "mix_size", "mix_ticket", "mix_uses"


def share_budget(sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: float) -> list[float]:
    """Split ``budget`` over sources by weight, none above ``max_repeats`` times its size.

    What a capped source can't take goes to the others by weight, until none
    is above its cap.
    """
    caps = [max_repeats * s for s in sizes]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), budget
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > caps[i]}
        for i in full or free:
            targets[i] = float(caps[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(caps[i] for i in full)
        free -= full
    return targets


def fill_exactly(lengths: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length fill ``budget`` best, using at most ``free`` of each.

    Bit s of ``reached`` says that some choice sums to s; ``via`` keeps the step
    that first reached it, from which the choice is read back.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    reached, every = 1, (1 << (budget + 1)) - 1
    via = np.full(budget + 1, -1, dtype=np.int64)
    steps: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        size, left, part = int(lengths[i]), int(min(free[i], budget // lengths[i])), 1
        while left > 0 and not reached >> budget & 1:
            part = min(part, left)
            new = (reached << (part * size)) & every & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), dtype=np.uint8)
                via[np.flatnonzero(np.unpackbits(bits, bitorder="little")[: budget + 1])] = len(steps)
                steps.append((int(i), part))
                reached |= new
            left -= part
            part *= 2
    at = reached.bit_length() - 1
    while at:
        i, part = steps[via[at]]
        taken[i] += part
        at -= part * int(lengths[i])
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """Whole passes over a source, and how many documents of each length are taken once more."""
    total = int((lengths * counts).sum())
    if total == 0:
        return 0, np.zeros(len(lengths), dtype=np.int64)
    goal = round(target)
    passes, rest = divmod(goal, total)
    taken = np.array([int(n) * rest // total for n in counts], dtype=np.int64)
    taken[lengths == 0] = 0
    left = rest - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= SEARCH_WORDS:
            break
        if lengths[i]:
            more = min(int(counts[i] - taken[i]), (left - SEARCH_WORDS) // int(lengths[i]) + 1, left // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    open_ = np.flatnonzero((lengths > 0) & (taken < counts) & (lengths <= left))
    if left > 0 and len(open_):
        taken[open_] += fill_exactly(lengths[open_], (counts - taken)[open_], min(left, SEARCH_WORDS))
    return passes, taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    passes, more = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), float(rows["target"].iloc[0]))
    return rows.assign(passes=passes, more=more)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the number of words and a seeded ticket of every row; rows without an id draw by their text."""
    return docs.withColumns({SIZE: word_count(F.col("text")),
                             TICKET: F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))})


def _choose(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """What the mix takes of each source and length: ``passes`` over all its rows, and once more those with a ticket up to ``last``.

    One row per source and length, with ``source_size`` and ``target``. ``last`` is null where no row is taken once more.
    """
    spark = sized.sparkSession
    sized = saved(sized.select("source", F.col(SIZE).alias("size"), F.col(TICKET).alias("ticket")), "mix-sizes")
    counts = saved(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-counts")
    totals = sorted(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("s")).collect(),
                    key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.s for r in totals]
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), max_repeats)
    goals = spark.createDataFrame([(r.source, r.s, t) for r, t in zip(totals, targets)], "goal_source string, source_size long, target double")
    fitted = saved(counts.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).drop("goal_source")
                   .groupBy("source").applyInPandas(
                       _fit_source, "source string, size long, n long, source_size long, target double, "
                                    "passes long, more long"), "mix-fit")
    fitted = fitted.withColumnsRenamed({"source": "fit_source", "size": "fit_size"})
    same_cell = F.col("source").eqNullSafe(F.col("fit_source")) & (F.col("size") == F.col("fit_size"))
    # Tickets are ordered in parts by value: a part's rows rank among themselves, after all rows of earlier parts.
    part = F.floor((F.col("ticket") / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.col("n") / ORDERED_TOGETHER)).alias("part")
    partly = sized.join(fitted.filter("more > 0"), same_cell).select("source", "size", "ticket", "more", part)
    cell = Window.partitionBy("source", "size")
    before = F.coalesce(F.sum("here").over(cell.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = (partly.groupBy("source", "size", "more", "part").agg(F.count("*").alias("here")).withColumn("before", before)
            .filter("before < more AND before + here >= more")
            .select(F.col("source").alias("fit_source"), F.col("size").alias("fit_size"), F.col("part").alias("end_part"), (F.col("more") - F.col("before")).alias("rank")))
    last = (partly.join(saved(ends, "mix-ends"), same_cell & (F.col("part") == F.col("end_part")))
            .withColumn("at", F.row_number().over(cell.orderBy("ticket"))).filter("at = rank")
            .select(F.col("source").alias("last_source"), F.col("size").alias("last_size"), F.col("ticket").alias("last")))
    choice = saved(fitted.join(last, F.col("fit_source").eqNullSafe(F.col("last_source")) & (F.col("fit_size") == F.col("last_size")), "left")
                 .select("fit_source", "fit_size", "source_size", "target", "passes", "last"), "mix-choice")
    discard(sized)
    return choice


def _with_uses(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with the choice for each row and ``USES``, how often the mix takes it.

    The choice has a row per source and length, so that Spark sends it to the rows while it is small.
    """
    ship_package(docs.sparkSession)
    sized = _sized(docs, seed)
    choice = _choose(sized, weights, share, max_repeats).select(*[F.col(c).alias(f"mix_{c}") for c in ("fit_source", "fit_size", "source_size", "target", "passes", "last")])
    once_more = F.coalesce(F.col(TICKET) <= F.col("mix_last"), F.lit(False)).cast("long")
    return (sized.join(choice, sized["source"].eqNullSafe(F.col("mix_fit_source")) & (F.col(SIZE) == F.col("mix_fit_size")))
            .withColumn(USES, F.when(F.col(SIZE) > 0, F.col("mix_passes") + once_more).otherwise(0)))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """Words that a mix takes from every document.

    Reads ``doc_id``, ``text`` and ``source``. The mix holds ``share`` times all
    words. Sources in code-point order, null last, weigh ``weights``, repeating;
    the sources of a corpus are few, and their totals come to the driver.
    Returns for every row ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    ``taken`` and ``uses``: how often it is used, at most ``max_repeats``, and size times that. A
    null or wordless text has size 0 and gives nothing. Rows that repeat an id are taken together. Where a
    source lacks more than 65,536 words after equal shares of each length, its longest documents
    fill up to there, and the exact search does the rest. Equal seeds give equal
    mixes. An empty table gives an empty result.
    """
    return (_with_uses(docs.select("doc_id", "text", "source"), weights, share, max_repeats, seed)
            .select("doc_id", "source", F.col(SIZE).alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
                    (F.col(SIZE) * F.col(USES)).alias("taken"), F.col(USES).alias("uses")))


def draw_mix(docs: DataFrame, **settings) -> DataFrame:
    """Rows of ``docs`` as often as :func:`mix_documents` uses them, where they stand. Rows without words are left out."""
    return (_with_uses(docs, **settings).filter(F.col(USES) > 0)
            .withColumn("mix_use", F.explode(F.sequence(F.lit(1).cast("long"), USES))).select(docs.columns))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, sources weighing 3, 1, 2 in turn."""
    return mix_documents(documents(spark, base_dir))

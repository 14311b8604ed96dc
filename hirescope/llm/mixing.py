"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled order. A document's virtual finish
time is the number of words its source has sent by then, divided by the
source's target; reading all queues in order of finish time interleaves the
sources in proportion to their targets, and the total budget is spent exactly
at virtual time 1. A source whose target exceeds its size is read again, up to
``max_passes`` times.

A source of any size is split by hash ranges of the shuffle key: running sums
are taken inside a range, and the sums of whole ranges give the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirescope.llm.text import SPACED_WORD

# The shuffle order of a source is cut into 2**12 ranges of hash values.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD)).cast("long")


def _queued(docs: DataFrame, text: str, source: str, doc_id: str, seed: int, columns: Sequence[str]) -> DataFrame:
    """Each row as a struct with its source, size and place in the shuffled order."""
    size = word_count(F.col(text))
    return docs.select(
        F.struct(*columns).alias("row"), F.col(source).isNull().alias("unnamed"),
        F.coalesce(F.col(source), F.lit("")).alias("name"), size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), size).alias("key"))


def source_targets(totals: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Add each source's ``target`` to its total size.

    Sources in code point order (the unnamed one last) take the weights in
    turn. Targets add up to the size of the corpus; none exceeds
    ``max_passes`` times its source, and what is cut off goes to the others by
    weight. The common level is found in one ordered pass: going up by the
    level at which a source is exhausted, the first source that the remaining
    budget cannot exhaust fixes it. One row per source takes part.
    """
    by_name = W.orderBy("unnamed", "name")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = (totals.withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * F.lit(max_passes))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    rising = W.orderBy("full_at", "unnamed", "name")
    spent = F.coalesce(F.sum("most").over(rising.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, W.unboundedFollowing))
    everything = W.partitionBy(F.lit(1))
    levelled = (ranked.withColumn("budget", F.sum("source_size").over(everything))
                .withColumn("level", (F.col("budget") - spent) / open_weight))
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return levelled.select(
        "unnamed", "name", "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(common["level"], F.lit(0.0)) * F.col("weight")).alias("target"))


def schedule(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_passes: int = 3, seed: int = 17,
             text: str = "text", source: str = "source", doc_id: str = "doc_id",
             columns: Sequence[str] = ("*",)) -> DataFrame:
    """Every row of ``docs`` with the passes in which the mix takes it.

    Returns ``row`` (a struct of the named ``columns`` of ``docs``, or of all;
    a plan without texts needs no shuffle of them), ``size`` (words separated by ASCII white space; null text has
    none), ``source_size``, ``target`` and ``passes``: for each pass that takes
    the document its ``finish`` time and the words ``taken``. The document at
    which a source's target ends is taken in part, so every source meets its
    target to the word. Rows that repeat count and queue like any other; equal
    rows are interchangeable, so reruns agree. An empty table gives no rows.
    """
    queued = _queued(docs, text, source, doc_id, seed, columns)
    piece = F.shiftrightunsigned("key", 64 - RANGE_BITS).alias("piece")
    pieces = (queued.groupBy("unnamed", "name", piece).agg(F.sum("size").alias("piece_size")))
    by_source = W.partitionBy("unnamed", "name")
    earlier = by_source.orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    offsets = pieces.select("unnamed", "name", "piece",
                            F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(pieces.groupBy("unnamed", "name").agg(F.sum("piece_size").alias("source_size")),
                             weights, max_passes)
    # One row per source and hash range: the join below has no hot key.
    places = offsets.join(targets, ["unnamed", "name"])
    in_piece = W.partitionBy("unnamed", "name", "piece").orderBy("key", "size").rowsBetween(W.unboundedPreceding, 0)
    lined_up = (queued.withColumn("piece", piece).withColumn("through", F.sum("size").over(in_piece))
                .join(places, ["unnamed", "name", "piece"])
                .withColumn("through", F.col("through") + F.col("offset")))
    words = F.round("target").cast("long")

    def one_pass(number: Column) -> Column:
        end = F.col("through") + number * F.col("source_size")
        left = words - (end - F.col("size"))
        return F.struct((number + 1).cast("int").alias("pass"), F.try_divide(end, F.col("target")).alias("finish"),
                        F.greatest(F.lit(0), F.least(F.col("size"), left)).alias("taken"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), one_pass), lambda p: p["taken"] > 0)
    return lined_up.select("row", "size", "source_size", "target", passes.alias("passes"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: documents in order of virtual finish time.

    A document read in several passes appears once for each. Beside the
    columns of ``docs`` there is one struct, ``mix``, with ``pass``, ``finish``
    and ``taken`` (fewer words than the document has where its source's target
    ends inside it); a column of that name in ``docs`` is replaced.
    """
    turns = schedule(docs, **settings).select("row", F.explode("passes").alias("mix"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "mix"]
    return turns.orderBy("mix.finish").select(*kept, "mix")

"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order.  A document's virtual finish time is the running size of
its queue divided by the source's target, so all sources reach their targets at time 1.  All documents are
then ordered by that time and taken until the total budget is spent.  Sources that are small for their weight
queue again, up to a stated number of passes.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadmargin.session import checkpointed

ROWS_PER_RANGE = 100_000  # rows that one running sum sorts together


def source_targets(sources: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``).

    ``budget_share`` times all sizes is shared by weight.  A source stops at ``max_repeats`` times its
    size, and what it leaves is shared again among the others, until none is above.
    """
    cap = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    # with sources in order of cap per weight, those that stop at their cap come first; `level` is what a unit of
    # weight gets if exactly the sources before this one have stopped
    filled = (
        sources.withColumns({"cap": cap, "budget": F.sum("source_size").over(everything) * budget_share})
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    )
    level = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.when(F.col("open"), level * F.col("weight")).otherwise(F.col("cap")).cast("double")
    return filled.withColumn("target", target).drop("cap", "budget", "level", "open")


def _running_size(rows: DataFrame, queue: list[str], part: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` up to each row of its queue in the order of ``part``, then ``order``.

    ``part`` cuts a queue into ranges.  Each range is summed on its own and starts from the total of the ranges
    before it, so no queue has to fit in one task.
    """
    keys = [*queue, "part"]
    rows = rows.withColumn("part", part)
    earlier = Window.partitionBy(*queue).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum("size").alias("sum")).select(*keys, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.sum("size").over(here)).join(starts, keys).withColumn(name, F.col(name) + F.col("start")).drop("part", "start")


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int = 2, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source", seed: int = 7,
) -> DataFrame:
    """One row per document: ``id_col``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` counts words (runs without ASCII white space; a null text has none), ``target`` is the source's, and
    ``taken`` is the words of the document in the mix: 0, its size, or up to ``max_repeats`` times it.

    ``weights`` has one positive ``weight`` per ``source``; a null source is a source of its own, and one without a
    weight is not taken.  The budget is ``budget_share`` times all words.  The order within a source depends only on
    ``seed`` and the ids, so reruns agree; rows with the same id follow each other, all kept.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    ranges = max(1, -(-sized.count() // ROWS_PER_RANGE))

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left").select("t.*", F.col("w.weight").cast("double"))
    open_sources = source_targets(known.where("weight > 0"), budget_share, max_repeats)
    targets = checkpointed(open_sources.unionByName(known.where("weight is null or weight <= 0").withColumn("target", F.lit(0.0))), "targets")

    # a place from 0 to 1 that depends on the id alone shuffles each source; the null source needs a key to join on
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / F.lit(float(2**53))
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    shuffled = sized.withColumns({"place": place, "queue": queue})
    queued = _running_size(shuffled, ["queue"], F.floor(F.col("place") * ranges), ["place", "id", "size"], "done")
    queued = queued.join(targets.withColumn("queue", queue).drop("source", "weight"), "queue")

    queued = checkpointed(queued, "queues")

    def finish(turn: int) -> Column:  # every pass puts the whole source in the queue again
        return F.when(F.col("target") > 0, (turn * F.col("source_size") + F.col("done")) / F.col("target"))

    turns = F.explode(F.array(*[finish(t) for t in range(max_repeats)])).alias("finish")
    timed = queued.select("id", "size", turns).where("finish is not null").withColumn("all", F.lit(0))
    # finish times are uneven, so their quantiles cut them into ranges of about the same number of rows
    parts = ranges * max_repeats
    cuts = timed.approxQuantile("finish", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    timed = Bucketizer(splits=splits, inputCol="finish", outputCol="range").transform(timed)
    spent = _running_size(timed, ["all"], F.col("range"), ["finish", "id", "size"], "spent")
    total = int((sized.agg(F.sum("size")).first()[0] or 0) * budget_share)
    last = spent.where(F.col("spent") <= total).agg(F.max(F.struct("finish", "id"))).first()[0]  # the last document in the mix
    if last is None:
        taken = F.lit(0)
    else:
        end = F.struct(F.lit(last["finish"]), F.lit(last["id"]).cast(queued.schema["id"].dataType))
        taken = sum(F.when(F.struct(finish(t), "id") <= end, F.col("size")).otherwise(0) for t in range(max_repeats))
        taken = F.when(F.col("target") > 0, taken).otherwise(0)
    return queued.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.cast("long").alias("taken"))

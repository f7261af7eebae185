"""Mixing sources to target weights.

Every source gets a number of words to contribute. Complete passes over a source come first;
the rest is drawn by Efraimidis-Spirakis sampling: each document has an exponential key scaled
by its quality weight, and the documents with the least keys are taken until their summed
sizes reach the source's budget. The key at which that happens is found from sums over ever
narrower ranges of keys, so no source is ever sorted in one task. Only DataFrame functions run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicube.llm.texts import WHITE, kept, read_table

#: Ranges that each search step splits the keys into, and the number of steps.
RANGES, STEPS = 10_000, 2
#: Times that the rest of a budget is drawn for again, among documents that still fit.
ROUNDS = 3


def word_count(text: str) -> Column:
    """Words between white space; a null text has none."""
    parts = F.split(F.coalesce(F.col(text), F.lit("")), WHITE)
    return (F.size(parts) - (F.element_at(parts, 1) == "").cast("int") - ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")).cast("long")


def sampling_position(doc_id: str, text: str, weight: Column, seed: int) -> Column:
    """The exponential key -ln(u) / weight, mapped to [0, 1) so that low values are drawn first.
    u depends on the id, the text and ``seed`` alone, so a rerun draws the same documents."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.least(F.lit(1.0) - F.pow(u, F.lit(1.0) / weight), F.lit(1.0 - 1e-12))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """``source, source_size`` with target: the total size shared by weight, no source above
    ``most_epochs`` times its size and the excess shared again among the others.

    In the order of cap by weight, the first sources meet their caps; the level is the share
    for each unit of weight that is left once those are served."""
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(most_epochs))
    every, order = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = capped.withColumn("level", left / open_weight)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), F.col("rank"), F.col("level")))).over(every)
    return levels.select("source", "source_size", F.least(F.col("cap"), F.coalesce(reached["level"] * F.col("weight"), F.col("cap"))).alias("target"))


def key_range(position: str, step: int = STEPS) -> Column:
    return F.floor(F.col(position) * float(RANGES**step)).cast("long")


def budget_ends(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source of ``budgets`` (source, start, left): end, the range of keys in which
    the documents of ``rows`` from ``start`` on have used up ``left`` words, and what is left
    before it. Each step finds that range and the next one splits it again."""
    found = budgets.select("source", "start", "left", F.lit(0).cast("long").alias("end"), F.col("left").alias("most"))
    for step in range(1, STEPS + 1):
        own = found.withColumnRenamed("source", "of")
        inside = (F.col("source").eqNullSafe(F.col("of")) & (F.floor(key_range("position", step) / RANGES) == F.col("end"))
                  & (key_range("position") >= F.col("start")) & (F.col("size") <= F.col("most")))
        sums = rows.join(own, inside).groupBy("source", key_range("position", step).alias("place")).agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size")
        # The range that holds the budget's end is the last that begins within it; one that fits whole is passed.
        begun = sums.withColumn("before", before).where(F.col("before") <= F.col("left"))
        last = begun.groupBy(F.col("source").alias("of")).agg(F.max(F.struct("place", "before", "size")).alias("last"))
        fits = F.lit(step == STEPS) & (F.col("last.before") + F.col("last.size") <= F.col("left"))
        found = kept(found.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "start", F.when(F.col("last").isNull(), F.col("left")).otherwise(F.col("left") - F.col("last.before") - F.when(fits, F.col("last.size")).otherwise(0)).alias("left"),
            F.when(F.col("last").isNull(), F.col("end") * RANGES).otherwise(F.col("last.place") + fits.cast("long")).alias("end"), "most"), "budget-ends")
    return found


def sampling_bands(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with epochs (complete passes) and bands: a document whose key lies in one and
    whose size is no more than the band's ``most`` is taken once more. ``rows`` has source, size
    and position. A document too long for the rest of a budget is passed over and the keys
    after it are tried, so that long documents don't keep a source from its target."""
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    out = kept(targets.withColumn("epochs", epochs), "source-targets")
    left = out.select("source", F.lit(0).cast("long").alias("start"), (F.col("target") - F.col("epochs") * F.col("source_size")).alias("left"))
    bands = []
    for k in range(ROUNDS):
        ends = budget_ends(rows, left)
        bands.append(f"band_{k}")
        own = ends.select(F.col("source").alias("of"), F.struct("start", "end", "most").alias(bands[-1]))
        out = out.join(own, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        left = ends.select("source", F.col("end").alias("start"), "left")
    return kept(out.select("source", "source_size", "target", "epochs", F.array(*bands).alias("bands")), "sampling-bands")


def prose_weight(size: str, text: str) -> Column:
    """Quality weight of a text: half for one without words or whose mean word length is far
    from prose."""
    return F.when(F.try_divide(F.length(text), F.col(size)).between(3, 13), F.lit(1.0)).otherwise(F.lit(0.5))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3, seed: int = 7,
    doc_id: str = "doc_id", source: str = "source", text: str = "text", quality: Column | None = None, keep_text: bool = True,
) -> DataFrame:
    """``docs`` with size (words), source_size, target (the source's words in the mix) and
    copies (how often the mix takes the document, 0 to ``most_epochs``).

    Sources in code point order, null last, get the weights in turn. The mix is as large as
    the input. ``quality`` is a positive weight for each row, by default ``prose_weight``; a
    null one counts as 1. Null texts have no words. Repeated rows share one key, so they are
    drawn together. An input column with the name of an added one is replaced."""
    added = ("size", "source_size", "target", "copies")
    sized = docs.drop(*added).withColumn("size", word_count(text))
    weight = F.coalesce(quality if quality is not None else prose_weight("size", text), F.lit(1.0))
    placed = sized.withColumn("mix_position", sampling_position(doc_id, text, weight, seed))
    placed = placed if keep_text else kept(placed.drop(text), "sized-documents")
    slim = placed.select(F.col(source).alias("source"), "size", F.col("mix_position").alias("position"))
    slim = kept(slim, "sized-rows") if keep_text else slim
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    bands = sampling_bands(slim, source_targets(kept(sizes, "source-sizes"), weights, most_epochs)).withColumnRenamed("source", "mix_source")
    place = key_range("mix_position")
    once_more = F.exists("bands", lambda b: (place >= b["start"]) & (place < b["end"]) & (F.col("size") <= b["most"]))
    return placed.join(bands, F.col(source).eqNullSafe(F.col("mix_source"))).withColumn(
        "copies", F.least(F.col("epochs") + once_more.cast("long"), F.lit(most_epochs))
    ).drop("mix_source", "mix_position", "epochs", "bands")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target, and taken (words the mix
    takes from the document, repeats counted)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, keep_text=False)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

"""Mixing sources to target weights: how many words of each document a training mix takes.

Every source has a word budget. Documents get hash-random keys; within a source they are
taken in key order, whole passes first, until a distributed prefix sum of their sizes
reaches the budget, where the last document is cut at the exact word. The running sums
are taken over ranges of the key space first and over documents only inside the one
range where the budget ends, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the key space per source over which sizes are summed first.
KEY_RANGE_BITS = 12
#: Sources up to which the per-source cuts are broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Word target of each source: ``share`` of all words, split by weight, capped at ``most`` passes.

    ``sizes`` has one row per source (``source``, ``source_size``). Weights repeat over
    the sources in code point order, null last. A source whose part exceeds its cap gets
    the cap; the excess goes to the others by weight. That ends where every open source
    gets the same number of words per unit of weight, which is found from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")).alias("weight"))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighted.withColumn("level", level).withColumn("full_at", F.col("cap") / F.col("weight"))
    open_level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    target = F.when(open_level.isNull(), F.col("cap")).otherwise(
        F.least(F.col("cap"), open_level["level"] * F.col("weight")))
    return levelled.select("source", "source_size", target.alias("target"))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget ends: whole passes, then the key and words of the last document.

    ``sized`` has ``source``, ``key`` and ``size`` per document. One row per source comes
    back. Documents with equal keys (repeated rows) share the words left at the cut.
    """
    key_range = F.shiftright("key", 63 - KEY_RANGE_BITS)
    ranges = sized.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("range_size"))
    in_source = Window.partitionBy("source").orderBy("key_range")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = (targets.withColumn("passes", passes.cast("long"))
               .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    last_range = (ranges.withColumn("range_before", F.sum("range_size").over(in_source) - F.col("range_size"))
                  .withColumnRenamed("source", "range_source")
                  .join(budgets, F.col("range_source").eqNullSafe(F.col("source")))
                  .where((F.col("range_before") < F.col("rest"))
                         & (F.col("rest") <= F.col("range_before") + F.col("range_size")))
                  .select("range_source", "key_range", "range_before", "rest"))
    keyed = (sized.withColumn("doc_range", key_range)
             .join(last_range, F.col("source").eqNullSafe(F.col("range_source"))
                   & (F.col("doc_range") == F.col("key_range")))
             .groupBy("source", "key").agg(F.sum("size").alias("key_size"), F.count("*").alias("key_rows"),
                                           F.first("range_before").alias("range_before"),
                                           F.first("rest").alias("rest")))
    in_range = Window.partitionBy("source").orderBy("key")
    last_key = (keyed.withColumn("left", F.col("rest") - F.col("range_before")
                                 - F.sum("key_size").over(in_range) + F.col("key_size"))
                .where((F.col("left") > 0) & (F.col("left") <= F.col("key_size")))
                .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"),
                        F.ceil(F.col("left") / F.col("key_rows")).cast("long").alias("cut_words")))
    return (budgets.join(last_key, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select(F.col("source").alias("cut_source"), "source_size", "target", "passes", "cut_key", "cut_words"))


def mix(documents: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 1,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words taken, repeats counted) to every row.

    Runs with the same seed take the same words. Null or empty texts have size 0 and give
    nothing; a null source is a source of its own; repeated rows are separate documents;
    an empty table stays empty. Columns that already bear one of the four names are
    replaced.
    """
    spark = documents.sparkSession
    key = F.xxhash64(F.lit(seed), F.col(id_column)).bitwiseAND(F.lit(2**63 - 1))
    sized = (documents.select(F.col(source_column).alias("source"), key.alias("key"),
                              word_count(F.col(text_column)).alias("size"))
             .checkpoint())
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = source_cuts(sized, source_targets(sizes, weights, share, most)).checkpoint()
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    added = ["size", "source_size", "target", "taken"]
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(source_column).alias("row_source"),
                            key.alias("key"), word_count(F.col(text_column)).alias("size"))
    extra = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
             .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    taken = F.col("passes") * F.col("size") + F.coalesce(extra, F.lit(0))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in added]
    return (rows.join(cuts, F.col("row_source").eqNullSafe(F.col("cut_source")))
            .select(*kept, "size", "source_size", "target", taken.cast("long").alias("taken")))


def materialize(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, a partly taken one cut after its last word.

    Documents of which no word is taken drop out.
    """
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0)
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    copies = F.concat(F.array_repeat(F.lit(0).cast("long"), whole),
                      F.when(part > 0, F.array(part.cast("long"))).otherwise(F.array().cast("array<long>")))
    words = F.regexp_extract_all(F.col(text_column), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0)
    first_words = F.array_join(F.slice(words, 1, F.greatest("cut_after", F.lit(1)).cast("int")), "")
    return (mixed.select(*columns, F.explode(copies).alias("cut_after"))
            .withColumn(text_column, F.when(F.col("cut_after") > 0, first_words).otherwise(F.col(text_column)))
            .select(*columns))

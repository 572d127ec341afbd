"""Removal of repeated passages through suffix order.

A start position is repeated when the ``length`` bytes from it also start elsewhere. In
suffix order such positions stand side by side, and the previous or next smaller position
gives the longest match that starts earlier in the corpus.

No task could order the suffixes of a whole corpus, so positions are dealt by content
first. The smallest hash among the short strings inside a window depends only on the
window's bytes: equal windows have the same one, wherever they start. Runs of windows with
the same smallest hash make segments. Segments whose hash occurs once hold no repeats and
go no further; equal segments are counted and stand for each other; only segments that
share a hash but differ are read again, and their suffixes put in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of the short strings, window starts in a segment at most, bytes hashed at once.
SHORT, LONGEST, CHUNK = 64, 512, 1 << 20
#: Bytes of segments whose suffixes are ordered at once, and windows compared at once.
BATCH, ORDERED = 2 << 20, 10_000
#: Different segments under one hash up to which one task orders them.
GROUP = 20_000
FACTOR = 0x9E3779B97F4A7C15


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every ``length`` consecutive values, by doubling."""
    powers, size, factor, whole, done = values.astype(np.uint64) + np.uint64(1), 1, FACTOR, None, 0
    while True:
        if length & size:
            if whole is None:
                whole = powers
            else:
                usable = len(values) - done - size + 1
                whole = whole[:usable] * np.uint64(factor) + powers[done:done + usable]
            done += size
        if done == length:
            return whole
        powers = powers[:-size] * np.uint64(factor) + powers[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    over = width - size
    return np.minimum(values[:-over], values[over:]) if over else values


def segments_of(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """(smallest hash, content hash, first start, starts, whether it may repeat itself) of each run of windows.

    Two windows of one run can only be equal if the run goes on after a window that starts
    with the smallest hash, which then occurs again.
    """
    starts = len(text) - length + 1
    codes = np.frombuffer(text, np.uint8)
    for begin in range(0, starts, CHUNK):
        part = codes[begin:begin + CHUNK + length - 1]
        hashes = mixed(rolling(part, SHORT))
        low = sliding_minimum(hashes, length - SHORT + 1)
        change = low[1:] != low[:-1]
        edges = np.r_[0, np.flatnonzero(change) + 1, len(low)]
        again = np.r_[0, np.cumsum((hashes[:len(low) - 1] == low[:-1]) & ~change), 0]
        own = again[edges[1:] - 1] > again[edges[:-1]]
        low = low.view(np.int64)
        for first, stop, repeats in zip(edges[:-1].tolist(), edges[1:].tolist(), own.tolist()):
            for at in range(first, stop, LONGEST):
                end = min(at + LONGEST, stop)
                content = xxhash.xxh64_intdigest(part[at:end + length - 1].data)
                yield int(low[first]), content - (1 << 63), begin + at, end - at, repeats


def segments(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = [(i, *s) for i, text in enumerate(part["text"]) if len(text) >= length
                        for s in segments_of(text, length)]
                table = pd.DataFrame(rows, columns=["place", "anchor", "content", "start", "starts", "own"])
                table.insert(0, "id", part["id"].take(table.pop("place")).array)
                yield table

    schema = T.StructType([texts.schema["id"], T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()),
                           T.StructField("start", T.IntegerType()), T.StructField("starts", T.IntegerType()),
                           T.StructField("own", T.BooleanType())])
    return texts.mapInPandas(cut, schema)


def smaller_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, in suffix order, the nearest one before and after it that starts earlier in the corpus.

    Of all earlier suffixes, one of these two shares the longest prefix with it. -1 and the
    number of suffixes mean that there is none. Each pass jumps over all that was passed before.
    """
    def before(positions: np.ndarray) -> np.ndarray:
        nearest = np.arange(len(positions)) - 1
        open_ = np.flatnonzero(nearest >= 0)
        while len(open_ := open_[(nearest[open_] >= 0) & (positions[nearest[open_]] > positions[open_])]):
            nearest[open_] = nearest[nearest[open_]]
        return nearest

    return before(positions), len(positions) - 1 - before(positions[::-1])[::-1]


def matched_starts(parts: list[bytes], starts: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which window starts of some segments have an earlier match, and which any match.

    ``order`` ranks the segments by where they first stand in the corpus. Suffixes are
    ordered by their first ``length`` bytes. The longest previous factor of a start is what it
    shares with the previous or next smaller position in that order; it has an earlier match
    if that is ``length`` bytes.
    """
    sizes = np.array([len(p) for p in parts])
    base = np.repeat(np.cumsum(sizes) - sizes, starts)
    inner = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    text = np.frombuffer(b"".join(parts), np.uint8)
    place = base + inner
    rank = np.repeat(order, starts).astype(np.int64) * (LONGEST + 1) + inner
    hashes = rolling(text, length)[place]
    by_hash = np.argsort(hashes, kind="stable")
    same = hashes[by_hash][1:] == hashes[by_hash][:-1]
    candidates = by_hash[np.r_[False, same] | np.r_[same, False]]
    earlier, any_ = np.zeros(len(place), bool), np.zeros(len(place), bool)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    at = 0
    while at < len(candidates):
        end = min(at + ORDERED, len(candidates))
        while end < len(candidates) and hashes[candidates[end]] == hashes[candidates[end - 1]]:
            end += 1
        some = candidates[at:end]
        rows = np.ascontiguousarray(windows[place[some]]).view(f"V{length}").ravel()
        suffixes = np.lexsort((rank[some], np.unique(rows, return_inverse=True)[1]))
        ordered, positions = rows[suffixes], rank[some][suffixes]
        joined = ordered[1:] == ordered[:-1]
        run = np.cumsum(np.r_[True, ~joined]) - 1
        previous, following = smaller_positions(positions)
        earlier[some[suffixes]] = (((previous >= 0) & (run[previous] == run))
                                   | ((following < len(run)) & (run[np.minimum(following, len(run) - 1)] == run)))
        any_[some[suffixes]] = np.r_[False, joined] | np.r_[joined, False]
        at = end
    return earlier, any_


def ranges_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return edge[::2], edge[1::2]


def compare_segments(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Ranges of repeated window starts of different segments that share a hash."""
    def order_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(table: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(table):
                table = table.sort_values(["id", "start", "content"], ignore_index=True)
                starts = table["starts"].to_numpy()
                earlier, any_ = matched_starts(list(table["bytes"]), starts, np.arange(len(table)), length)
                flags = np.split(earlier if keep_first else any_, np.cumsum(starts)[:-1])
                for anchor, content, part in zip(table["anchor"], table["content"], flags):
                    out += [(anchor, content, a, b) for a, b in zip(*ranges_of(part))]
            return pd.DataFrame(out, columns=["anchor", "content", "from", "to"])

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch["bytes"].str.len().sum()
            if size > BATCH:
                table = pd.concat(waiting, ignore_index=True)
                open_ = (table["anchor"] == table["anchor"].iloc[-1]).to_numpy()
                yield found(table[~open_])
                waiting = [table[open_]]
                size = waiting[0]["bytes"].str.len().sum()
        if waiting:
            yield found(pd.concat(waiting, ignore_index=True))

    return (rows.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(order_suffixes, "anchor long, content long, from int, to int"))


def compare_windows(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for hashes with more segments than one task should order: each window is dealt by its bytes."""
    one = rows.select("anchor", "content", "id", "start", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("starts")), lambda i: F.md5(F.substring("bytes", i, F.lit(length))))).alias("from", "window"))
    at = F.struct(F.col("id"), F.col("start") + F.col("from"))
    counted = one.groupBy("window").agg(F.count("*").alias("times"), F.min(at).alias("first_at"))
    repeated = (at != F.col("first_at")) if keep_first else F.col("times") > 1
    return (one.join(counted.where("times > 1"), "window").where(repeated)
            .select("anchor", "content", F.col("from").cast("int"), (F.col("from") + 1).cast("int").alias("to")))


def repeated_ranges(texts: DataFrame, length: int, keep_first: bool, group: int = GROUP) -> DataFrame:
    """(``id``, ``from``, ``to``): byte ranges of each text whose windows are repeated."""
    cut = segments(texts, length).persist()
    shared = (cut.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("low"),
                                        F.max("content").alias("high"), F.max("own").alias("any_own"))
              .where("times > 1 or any_own")
              .select("anchor", (F.col("any_own") | (F.col("low") != F.col("high"))).alias("differ")))
    again = cut.join(shared, "anchor").checkpoint()
    cut.unpersist()
    different = (again.groupBy("anchor", "content", "differ")
                 .agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "starts")).alias("first"))
                 .select("anchor", "content", "differ", "copies", "first.*"))
    sized = different.groupBy("anchor").agg((F.count("*") > group).alias("large"))
    read = (different.where("differ").join(sized, "anchor")
            .withColumnRenamed("id", "first_id")
            .join(texts, F.col("first_id") == F.col("id"))
            .select("anchor", "content", "id", "start", "starts", "large",
                    F.substring("text", F.col("start") + 1, F.col("starts") + length - 1).alias("bytes"))
            .persist())
    inner = (compare_segments(read.where("not large"), length, keep_first)
             .unionByName(compare_windows(read.where("large"), length, keep_first)).checkpoint())
    read.unpersist()
    copied = different.where("copies > 1").select("anchor", "content", F.col("id").alias("first_id"),
                                                  F.col("start").alias("first_start"))
    whole = again.join(copied, ["anchor", "content"])
    if keep_first:
        whole = whole.where((F.col("id") != F.col("first_id")) | (F.col("start") != F.col("first_start")))
    part = again.where("differ").join(inner, ["anchor", "content"])
    return (whole.select("id", F.col("start").alias("from"), (F.col("start") + F.col("starts")).alias("to"))
            .union(part.select("id", F.col("start") + F.col("from"), F.col("start") + F.col("to")))
            .select("id", "from", (F.col("to") + length - 1).alias("to")))


def remove_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True,
                   id_column: str = "doc_id", text_column: str = "text", group: int = GROUP) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers out of every text.

    Strings are judged on the texts as given and never span two. With ``keep_first`` the
    first copy, by id and position, stays; without, every copy goes. Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes
    that remain (a cut may fall inside a character). Null texts are empty. Ids name
    documents: rows that share one share its removed ranges, and rows without an id are
    compared with nothing. An empty table gives no rows; other columns are ignored.
    """
    if length < 2 * SHORT:
        raise ValueError(f"strings must have {2 * SHORT} bytes at least")
    texts = documents.select(F.col(id_column).alias("id"),
                             F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    ranges = (repeated_ranges(texts.where("id is not null"), length, keep_first, group)
              .groupBy(F.col("id").alias("range_id")).agg(F.collect_list(F.struct("from", "to")).alias("ranges")))

    @F.pandas_udf("struct<kept binary, spans long>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        kept, spans = [], []
        for text, found in zip(texts, ranges):
            count = 0
            if found is not None and len(found):
                rest, end = [], 0
                for a, b in sorted((r["from"], r["to"]) for r in found):
                    if (a > end or not count) and a < len(text):
                        count += 1
                        rest.append(text[end:a])
                    end = max(end, b)
                text = b"".join([*rest, text[end:]])
            kept.append(text)
            spans.append(count)
        return pd.DataFrame({"kept": kept, "spans": spans})

    return (texts.join(ranges, F.col("id") == F.col("range_id"), "left")
            .select("id", F.length("text").cast("long").alias("n_bytes"), cut("text", "ranges").alias("cut"))
            .select(F.col("id").alias(id_column), "n_bytes",
                    (F.col("n_bytes") - F.length("cut.kept")).alias("n_removed"),
                    F.col("cut.spans").alias("n_spans"), F.col("cut.kept").alias("kept")))

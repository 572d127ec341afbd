"""Best-fit packing of tokenized documents into sequences of a fixed length.

Minimum bin slack: for each bin, a bitset subset-sum over the piece lengths still
available finds the fullest feasible combination, which is then removed. Only the number
of pieces per length matters for that, so a combination is taken as many times at once
as its pieces last. Each such step uses up a length: a corpus of any size is packed in
about as many steps as there are lengths, and no task or driver ever holds its pieces.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Split pattern of the byte-level tokenizers whose rank files this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Slices into which the pieces of one length are dealt while they are numbered.
SLICES = 256


class Encoder:
    """Token ids (little-endian unsigned 32-bit) of texts, which may spell out ``added`` tokens."""

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.added = dict(added or {})
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens=self.added,
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})

    def encode(self, text: str) -> bytes:
        spelt = any(token in text for token in self.added)
        ids = self.encoding.encode(text, allowed_special="all") if spelt else self.encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def pieces(documents: DataFrame, ranks: bytes, added: dict[str, int] | None, length: int, end_id: int,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut what is longer than ``length``.

    One row per piece: ``piece`` from 0, ``start`` (ids before it), ``length`` and the
    CRC-32 of its ids. The first piece of a cut document takes the remainder.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = Encoder(ranks, added), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for place, text in enumerate(batch["text"]):
                ids = encoder.encode(text or "") + end
                total, begin = len(ids) // 4, 0
                stop = (total - 1) % length + 1
                for number in range((total + length - 1) // length):
                    rows.append((place, number, begin, stop - begin, zlib.crc32(ids[4 * begin:4 * stop])))
                    begin, stop = stop, stop + length
            table = pd.DataFrame(rows, columns=["place", "piece", "start", "length", "ids_crc32"])
            table.insert(0, "id", batch["id"].take(table.pop("place")).array)
            yield table

    id_type = documents.schema[id_column].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(cut, schema))


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths that leaves the least slack: length -> copies.

    It holds the longest available piece; the others come from a subset-sum over bitsets,
    where bit s says that some choice of the lengths seen so far adds up to s.
    """
    lengths = sorted((n for n, left in counts.items() if left), reverse=True)
    seed = lengths[0]
    room = capacity - seed
    every, reach, seen = (1 << (room + 1)) - 1, 1, []
    for n in lengths:
        copies = min(counts[n] - (n == seed), room // n)
        seen.append((n, copies, reach))
        step = 1
        while copies > 0:
            step = min(step, copies)
            reach |= (reach << (n * step)) & every
            copies, step = copies - step, step * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {seed: 1}
    for n, copies, before in reversed(seen):
        used = next(k for k in range(copies + 1) if total >= k * n and before >> (total - k * n) & 1)
        if used:
            chosen[n] = chosen.get(n, 0) + used
            total -= used * n
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Places for the numbered pieces of each length.

    Per length, rows of (first number, copies per bin, first bin, offset in the bin),
    by first number.
    """
    left, places, first_bin = dict(counts), {n: [] for n in counts}, 0
    taken = dict.fromkeys(counts, 0)
    while any(left.values()):
        chosen = fullest_combination(left, capacity)
        times = min(left[n] // copies for n, copies in chosen.items())
        offset = 0
        for n, copies in chosen.items():
            places[n].append((taken[n], copies, first_bin, offset))
            taken[n] += copies * times
            left[n] -= copies * times
            offset += copies * n
        first_bin += times
    return {n: np.array(rows, np.int64) for n, rows in places.items() if rows}


def pack(documents: DataFrame, ranks: bytes, added: dict[str, int] | None = None, length: int = 1024, end_id: int = 2,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the method finds.

    ``ranks`` is the content of a tokenizer's rank file and ``added`` the ids of its added
    tokens, which texts may spell out. One row per piece, with the
    ``sequence_id`` it goes to and its ``offset`` there; offsets are gapless from 0.
    Null and empty texts are the end id alone; repeated rows are packed each; an empty
    table gives no rows. Other columns are ignored.
    """
    cut = pieces(documents, ranks, added, length, end_id, id_column, text_column).checkpoint()
    dealt = cut.withColumn("slice", F.pmod(F.xxhash64("id", "piece"), F.lit(SLICES)))
    sizes = dealt.groupBy("length", "slice").count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = plan_bins(counts, length)
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    in_slice = Window.partitionBy("length", "slice").orderBy("id", "piece", "start", "ids_crc32")
    numbered = (dealt.withColumn("place", F.row_number().over(in_slice) - 1)
                .join(starts, ["length", "slice"])
                .withColumn("number", F.col("first") + F.col("place")))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def placed(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.empty((len(lengths), 2), np.int64)
        sizes, numbers = lengths.to_numpy(), numbers.to_numpy()
        for n in np.unique(sizes):
            mine, rows = np.flatnonzero(sizes == n), places[n]
            first, copies, first_bin, offset = rows[np.searchsorted(rows[:, 0], numbers[mine], "right") - 1].T
            nth = numbers[mine] - first
            out[mine, 0] = first_bin + nth // copies
            out[mine, 1] = offset + nth % copies * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (numbered.withColumn("at", placed("length", "number"))
            .select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
                    F.col("at.sequence_id").alias("sequence_id"), F.col("at.offset").alias("offset")))

"""Document fingerprints: threshold-scaled sketches of character shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Sketches of
two texts, however unequal, keep the same hashes of what they share, so the share of the
smaller sketch found in the larger estimates containment, and the union of two sketches is
the sketch of both texts together.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of a shingle (a power of two) and hashes out of which one is kept: few enough
#: that texts of a line or two have hashes which the sketches of longer texts keep too.
SHINGLE, SCALE = 16, 8
#: Bytes of a kept hash.
WIDTH = 6
#: Documents whose fingerprints a task holds before it hands them on.
ROWS = 200


def sketch(points: np.ndarray) -> np.ndarray:
    """Sorted kept hashes (48 bits) of a text given as code points.

    A text shorter than a shingle is one shingle. The smallest hash is kept even if it is
    over the fraction, so that only an empty text has an empty sketch.
    """
    if not len(points):
        return np.empty(0, np.uint64)
    hashes, size, factor = points.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    if len(hashes) < SHINGLE:
        hashes = np.r_[hashes, np.zeros(SHINGLE - len(hashes), np.uint64)]
    while size < SHINGLE:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93), (16, 1)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    hashes >>= np.uint64(16)
    kept = hashes[hashes < np.uint64((1 << 48) // SCALE)]
    return np.unique(kept) if len(kept) else hashes.min(keepdims=True)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller sketch that the larger holds; two empty ones are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def as_text(hashes: np.ndarray) -> str:
    """A sketch as a string: base64 of its hashes, six bytes each, ascending."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - WIDTH:].tobytes()).decode()


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), "<u4")


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy whose second half comes from the next document.

    Next is by descending id, after the last the first. The last floor(n / 2) characters
    are replaced by as many first ones (or all) of the next text. Returns the id,
    ``n_chars``, ``edited_sha256``, both fingerprints and ``near_edited`` and ``near_next``,
    the likeness of the document's fingerprint to the edited and the next text's. Ids are
    numbers. Null texts are empty; rows without an id come last; rows that share an id go
    by text; a table of one row is its own next; an empty table gives no rows. Other
    columns are ignored.

    Documents are dealt once, by ranges of ids, and read in order. The first document of
    each range also goes to the end of the range before it, as the next of its last one.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    edges = sorted(set(rows.agg(F.percentile_approx("id", shares, 20 * ranges)).first()[0] or []))
    below = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < F.col("id"))) if edges else F.lit(0)
    placed = rows.withColumn("place", F.when(F.col("id").isNull(), len(edges)).otherwise(len(edges) - below))
    heads = {r["place"]: r["id"] for r in placed.groupBy("place").agg(F.max("id").alias("id")).collect()}
    order = sorted(heads)
    before = spark.createDataFrame([(order[i], heads[order[i]], order[i - 1]) for i in range(len(order))],
                                   f"place int, head {documents.schema[id_column].dataType.simpleString()}, before int")
    own, guest = F.struct("place", F.lit(False).alias("guest")), F.struct(F.col("before").alias("place"), F.lit(True).alias("guest"))
    dealt = (placed.join(F.broadcast(before), "place")
             .withColumn("to", F.explode(F.when(F.col("id").eqNullSafe(F.col("head")), F.array(own, guest))
                                         .otherwise(F.array(own))))
             .select("to.place", "to.guest", "id", "text")
             .repartition(ranges, "place")
             .sortWithinPartitions("place", "guest", F.desc_nulls_last("id"), "text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            found = []
            for place, is_guest, name, text in zip(batch["place"], batch["guest"], batch["id"], batch["text"]):
                points = code_points(text)
                own = sketch(points)
                if last is not None and last[0] == place:
                    _, before_name, before_text, before_points, before_own = last
                    half = len(before_text) // 2
                    kept = len(before_text) - half
                    edited = sketch(np.concatenate([before_points[:kept], points[:half]]))
                    digest = hashlib.sha256((before_text[:kept] + text[:half]).encode()).hexdigest()
                    found.append((before_name, len(before_text), digest, as_text(before_own), as_text(edited),
                                  likeness(before_own, edited), likeness(before_own, own)))
                last = None if is_guest else (place, name, text, points, own)
                if len(found) == ROWS:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
            yield pd.DataFrame(found, columns=columns)

    schema = T.StructType([T.StructField(id_column, documents.schema[id_column].dataType),
                           T.StructField("n_chars", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                           *(T.StructField(c, T.DoubleType()) for c in ("near_edited", "near_next"))])
    columns = schema.names
    return dealt.mapInPandas(compare, schema)

"""Language identification with error-correcting output codes.

Each language has a codeword. One linear classifier over byte n-grams learns each bit of
the codewords. Decoding adds up, per language, how far the bits' margins are from its
codeword, each bit weighted by how well its classifier told that language on the training
sample, and picks the nearest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hash buckets of the byte n-grams of each length.
BUCKETS, LENGTHS = 2048, (2, 3)
#: Texts whose n-grams are counted at once, up to this many bytes.
CHUNK = 4 << 20
LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"


def counts(texts: list[bytes]) -> np.ndarray:
    """N-gram profile (length-normalised square roots of counts) of each UTF-8 text, A-Z lowered."""
    out = np.zeros((len(texts), BUCKETS * len(LENGTHS)), np.float32)
    for row, text in enumerate(texts):
        for at in range(0, len(text), CHUNK):
            codes = np.frombuffer(text[at:at + CHUNK + max(LENGTHS) - 1].lower(), np.uint8).astype(np.uint32)
            for i, n in enumerate(LENGTHS):
                if len(codes) >= n:
                    gram = codes[:-n + 1] * np.uint32(0x9E3779B1)
                    for k in range(1, n):
                        gram = (gram ^ codes[k:len(codes) - n + 1 + k]) * np.uint32(0x85EBCA6B)
                    found = np.bincount(gram[:CHUNK] >> np.uint32(21), minlength=BUCKETS)
                    out[row, i * BUCKETS:(i + 1) * BUCKETS] += found
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 per class. Up to seven classes get every distinct split of the classes;
    more get the random code, out of many drawn, whose closest rows are farthest apart."""
    if classes <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(splits or [(1,) * classes]).T
    draw, bits = np.random.default_rng(seed), int(np.ceil(15 * np.log2(classes)))

    def closest(code: np.ndarray) -> int:
        return int((code @ code.T - 2 * bits * np.eye(classes)).max())

    return min((draw.choice((-1, 1), (classes, bits)) for _ in range(200)), key=closest)


@dataclass
class LanguageModel:
    """Codewords, a linear classifier per bit and each bit's weight for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of each text against each language's codeword."""
        margins = profiles @ self.weights + self.bias
        return np.einsum("nlb,lb->nl", np.logaddexp(0, -margins[:, None, :] * self.code), self.trust)


def fit(profiles: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 1.0, decay: float = 1e-5) -> LanguageModel:
    """Learn the bit classifiers by logistic regression (Adam, whole sample at each step)."""
    languages = sorted(set(labels))
    code = codewords(len(languages)).astype(np.float32)
    place = np.searchsorted(languages, labels)
    target = code[place]
    share = 1 / np.bincount(place)[place][:, None] / len(languages)
    weights = np.zeros((profiles.shape[1] + 1, code.shape[1]), np.float32)
    inputs = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        pull = -target / (1 + np.exp(np.clip(target * (inputs @ weights), -30, 30))) * share
        slope = inputs.T @ pull.astype(np.float32) + decay * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= rate * 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    right = (inputs @ weights * target > 0).astype(np.float64)
    trust = np.stack([right[place == i].mean(axis=0) for i in range(len(languages))]) + 1e-3
    return LanguageModel(languages, code, weights[:-1], weights[-1], trust / trust.sum(axis=1, keepdims=True))


def train(documents: DataFrame, usable: Column, sample_rows: int = 1500, seed: int = 7,
          text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id") -> LanguageModel | None:
    """Fit on about ``sample_rows`` documents of each language, drawn by a hash of their id.

    Only rows where ``usable`` holds count, with a text and a language. Executors send
    profiles of fixed size, not texts. Without any such row there is no model.
    """
    known = documents.select(F.col(text_column).cast("binary").alias("text"), F.col(language_column).alias("lang"),
                             F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 30)).alias("draw"),
                             usable.alias("usable")).where("usable and text is not null and lang is not null")
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not rows:
        return None
    chance = F.element_at(F.create_map(*[F.lit(v) for lang, n in rows.items()
                                         for v in (lang, int(min(1.0, sample_rows / n) * (1 << 30)) + 1)]), F.col("lang"))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "profile": [
                row.tobytes() for row in counts(list(batch["text"])).astype(np.float16)]})

    sample = (known.where(F.col("draw") < chance).select("text", "lang")
              .mapInPandas(profile, "lang string, profile binary").toPandas()
              .sort_values(["lang", "profile"], ignore_index=True))
    if sample.empty:
        return None
    profiles = np.stack([np.frombuffer(p, np.float16) for p in sample["profile"]]).astype(np.float32)
    return fit(profiles, sample["lang"].to_numpy())


def identify(documents: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, from its whole text.

    ``ambiguous`` says that the two nearest codewords are almost equally near. Texts that
    are null or hold no letter are ``und`` with score 0, as are all without a model.
    Columns that already bear one of the three names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang string, score double, ambiguous boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = sent.value
        out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "ambiguous": True}, index=range(len(texts)))
        readable = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model else []
        for at in range(0, len(readable), 512):
            part = readable[at:at + 512]
            losses = model.losses(counts([texts.iloc[i].encode() for i in part]))
            likely = np.exp(4 * (losses.min(axis=1, keepdims=True) - losses))
            likely /= likely.sum(axis=1, keepdims=True)
            best = losses.argmin(axis=1)
            score = likely[np.arange(len(part)), best]
            out.loc[part, "lang"] = np.array(model.languages, object)[best]
            out.loc[part, "score"] = score
            out.loc[part, "ambiguous"] = score < 0.6
        return out

    added = ["lang_pred", "score", "ambiguous"]
    kept = [c for c in documents.columns if c not in added]
    found = documents.select(*kept, predict(F.col(text_column)).alias("found by codewords"))
    return found.select(*kept, *[F.col("found by codewords")[a].alias(b) for a, b in
                                 zip(("lang", "score", "ambiguous"), added)])

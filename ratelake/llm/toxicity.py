"""Toxic spans by a linear-chain conditional random field.

Only documents are labelled, so tokens get labels first: words and word beginnings whose
share among toxic documents is far above chance mark a toxic document's tokens. A chain
with two states, plain and toxic, is trained on windows of labelled tokens. Forward and
backward passes give each token's probability to be toxic; the highest one scores the
document, and runs of likely ones are the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that serve as features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Tokens of a training window, and steps after which a plain run has forgotten its start.
WINDOW, FORGET = 24, 64
#: Tokens whose odds a worker remembers before it starts afresh, and the length of those it does not remember.
REMEMBERED_WORDS, LONG_WORD = 100_000, 100
SPAN_LEVEL = 0.5


def features(word: str) -> list[str]:
    """A word's features, most specific first: itself, then its beginnings, longest first."""
    return [f"={word}", *(f"^{word[:n]}" for n in reversed(BEGINNINGS) if len(word) > n)]


@dataclass
class ToxicModel:
    """Feature weights of the toxic state, and log potentials of the chain's steps."""

    weights: dict[str, float]
    plain: float
    steps: np.ndarray
    seen: dict[str, float | None] = field(default_factory=dict, repr=False)

    def emission(self, token: str) -> float | None:
        """Log odds of a token to be toxic by its features; None for one without any."""
        parts = [[self.weights[f] for f in features(w) if f in self.weights] for w in LETTERS.findall(token.lower())]
        return max((sum(p) for p in parts if p), default=None)

    def emissions(self, tokens: list[str]) -> list[tuple[int, float]]:
        """Places and log odds of the tokens that have features."""
        seen = self.seen
        if len(seen) > REMEMBERED_WORDS:
            seen.clear()
        odds = {t: seen[t] if t in seen else self.emission(t) for t in set(tokens)}
        seen.update((t, v) for t, v in odds.items() if len(t) < LONG_WORD)
        values = list(map(odds.__getitem__, tokens))
        if not any(v is not None for v in set(values)):
            return []
        return [(i, v) for i, v in enumerate(values) if v is not None]

    def marginals(self, length: int, marked: list[tuple[int, float]]) -> np.ndarray:
        """Probability to be toxic of each marked token, or of a plain one if none is marked.

        Runs of plain tokens between marked ones are crossed by powers of one step's matrix.
        """
        chain = np.exp(self.steps)
        plain = chain * np.exp([0.0, self.plain])
        powers = [np.eye(2)]
        for _ in range(FORGET):
            powers.append(powers[-1] @ plain)
            powers[-1] /= powers[-1].sum()
        places = [i for i, _ in marked] or [length // 2]
        odds = [np.exp([0.0, v + self.plain]) for _, v in marked] or [np.exp([0.0, self.plain])]
        cross = lambda gap: powers[min(gap, FORGET)]
        # No step leads to the first token; if it is plain, the chain starts from its odds.
        forward, state, last = [], np.exp([0.0, self.plain]), 0
        for place, odd in zip(places, odds):
            state = (state @ cross(place - last - 1) @ chain if place else 1.0) * odd
            state, last = state / state.sum(), place
            forward.append(state)
        out, state, after = [], np.ones(2), length
        for place, odd, front in zip(reversed(places), reversed(odds), reversed(forward)):
            gap = after - place - 1
            back = cross(gap) @ state if after == length else cross(gap) @ chain @ state
            both = front * back
            out.append(both[1] / both.sum())
            state, after = odd * back / back.sum(), place
        return np.array(out[::-1])


def fit_chain(windows: np.ndarray, labels: np.ndarray, size: int, steps: int = 150, rate: float = 0.15,
              decay: float = 2e-3) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights by gradient ascent of the labels' log likelihood.

    ``windows`` (windows x tokens x features per token) holds feature numbers, ``size``
    where there is none. Gradients are observed minus expected counts, the expected ones
    from forward and backward passes over all windows at once.
    """
    weights, plain, chain = np.zeros(size + 1), 0.0, np.zeros((2, 2))
    moments = [[np.zeros(size + 1), np.zeros(size + 1)], [0.0, 0.0], [np.zeros((2, 2)), np.zeros((2, 2))]]
    count, length = labels.shape
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[:, :-1], labels[:, 1:]), 1)
    for step in range(1, steps + 1):
        odds = np.exp(np.stack([np.zeros(labels.shape), weights[windows].sum(axis=2) + plain], axis=2))
        move = np.exp(chain)
        front, back = np.empty((length, count, 2)), np.ones((length, count, 2))
        front[0] = odds[:, 0] / odds[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            front[t] = front[t - 1] @ move * odds[:, t]
            front[t] /= front[t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            back[t] = (odds[:, t + 1] * back[t + 1]) @ move.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        toxic = front * back
        toxic = (toxic[..., 1] / toxic.sum(axis=2)).T
        pairs = front[:-1, :, :, None] * move * (odds.transpose(1, 0, 2)[1:] * back[1:])[:, :, None, :]
        pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        gap = labels - toxic
        slope = np.bincount(windows.ravel(), np.repeat(gap.ravel(), windows.shape[2]), size + 1)
        slopes = [slope / count - decay * weights, gap.sum() / count, (observed - pairs) / count - decay * chain]
        moved = []
        for value, slope, moment in zip((weights, plain, chain), slopes, moments):
            moment[0], moment[1] = 0.9 * moment[0] + 0.1 * slope, 0.99 * moment[1] + 0.01 * slope**2
            moved.append(value + rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8))
        weights, plain, chain = moved
        weights[size] = 0.0
    return weights, float(plain), chain


def train(documents: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 4000, seed: int = 11,
          id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicModel:
    """Fit on about ``sample_rows`` toxic and as many other labelled documents, drawn by a hash of their id.

    Only rows where ``usable`` holds count. Without toxic documents the model has no
    features and finds nothing.
    """
    key = F.xxhash64(F.lit(seed), F.col("label_id"))
    marks = (labels.select(F.col(id_column).alias("label_id"), F.col(label_column).cast("int").alias("toxic"))
             .where("label_id is not null and toxic is not null").groupBy("label_id").agg(F.max("toxic").alias("toxic"))
             .withColumn("draw", F.pmod(key, F.lit(1 << 30))))
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), usable.alias("usable"))
             .where("usable and text is not null").drop("usable"))
    rows = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if not rows.get(1):
        return ToxicModel({}, -10.0, np.zeros((2, 2)))
    chance = F.when(F.col("toxic") == 1, F.lit(min(1.0, sample_rows / rows[1]))).otherwise(
        F.lit(min(1.0, sample_rows / rows.get(0, 1))))
    drawn = marks.where(F.col("draw") < chance * (1 << 30)).select("label_id", "toxic")
    if drawn.count() <= 4 * sample_rows:  # as expected; by plain join if the draw was off
        drawn = F.broadcast(drawn)
    sample = texts.join(drawn, F.col("id") == F.col("label_id")).select("text", "toxic")

    def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update({f for w in set(LETTERS.findall(text.lower())) for f in features(w)})
                found[toxic][""] += 1
            for toxic, counter in found.items():
                yield pd.DataFrame({"feature": list(counter), "toxic": toxic, "rows": list(counter.values())})

    counted = (sample.mapInPandas(count_features, "feature string, toxic int, rows long").groupBy("feature")
               .agg(F.sum(F.expr("if(toxic = 1, rows, 0)")).alias("bad"),
                    F.sum(F.expr("if(toxic = 0, rows, 0)")).alias("good"))
               .where("bad > 2").checkpoint())
    all_bad, all_good = (counted.where("feature = ''").select("bad", "good").first() or (0, 0))
    # Twice the log likelihood ratio of "more frequent in toxic documents" against chance,
    # which must exceed what the best of so many features reaches by luck.
    share = max(all_bad, 1) / max(all_bad + all_good, 1)
    own = F.col("bad") / (F.col("bad") + F.col("good"))
    gain = 2 * (F.col("bad") * F.log(own / share) + F.when(
        F.col("good") > 0, F.col("good") * F.log((1 - own) / (1 - share + 1e-12))).otherwise(0))
    tested = counted.count()
    telling = (counted.where("feature <> ''").withColumn("gain", gain)
               .where((own > 0.8) & (F.col("gain") > 2 * np.log(tested + 1.0)))
               .orderBy(F.desc("gain"), "feature"))
    names = [r["feature"] for r in telling.select("feature").collect()]
    number = {name: i for i, name in enumerate(names)}
    width = 1 + len(BEGINNINGS)

    def cut_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = LETTERS.findall(text.lower())
                told = [[number[f] for f in features(w) if f in number] for w in words]
                marked = [i for i, t in enumerate(told) if t]
                middle = marked[:: max(1, len(marked) // 4)][:4] or [len(words) // 2]
                for at in middle:
                    start = max(0, min(at - WINDOW // 2, len(words) - WINDOW))
                    part = told[start:start + WINDOW]
                    part += [[]] * (WINDOW - len(part))
                    rows.append(([n for t in part for n in (t + [len(number)] * width)[:width]],
                                 [int(bool(t) and toxic == 1) for t in part]))
            yield pd.DataFrame(rows, columns=["tokens", "labels"])

    table = sample.mapInPandas(cut_windows, "tokens array<int>, labels array<int>").toPandas()
    if table.empty or not names:
        return ToxicModel({}, -10.0, np.zeros((2, 2)))
    table = table.sort_values(["tokens", "labels"], key=lambda c: c.map(tuple))
    windows = np.stack(table["tokens"]).reshape(len(table), WINDOW, width)
    weights, plain, steps = fit_chain(windows, np.stack(table["labels"]), len(number))
    return ToxicModel(dict(zip(names, weights.tolist())), plain, steps)


def score(documents: DataFrame, model: ToxicModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` (start, end in characters) to every row.

    Null and empty texts score as a plain token does. Columns that already bear one of
    the two names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<score double, spans array<struct<start: int, end: int>>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        model = sent.value
        lowest = float(model.marginals(2 * FORGET, [])[0])
        scores, spans = [], []
        for text in texts:
            tokens = (text or "").split()
            marked, found, top = model.emissions(tokens), [], lowest
            if marked:
                likely = model.marginals(len(tokens), marked)
                top = max(top, float(likely.max()))
                bad = {i for (i, _), p in zip(marked, likely) if p >= SPAN_LEVEL}
                if bad:
                    for i, m in enumerate(re.finditer(r"\S+", text)):
                        if i in bad:
                            if i - 1 in bad:
                                found[-1]["end"] = m.end()
                            else:
                                found.append({"start": m.start(), "end": m.end()})
            scores.append(top)
            spans.append(found)
        return pd.DataFrame({"score": scores, "spans": spans})

    kept = [c for c in documents.columns if c not in ("score", "toxic_spans")]
    tagged = documents.select(*kept, tag(F.col(text_column)).alias("tagged by chain"))
    return tagged.select(*kept, F.col("tagged by chain")["score"].alias("score"),
                         F.col("tagged by chain")["spans"].alias("toxic_spans"))

"""Personal data by patterns and a character-level network.

Patterns find e-mail and IP addresses, payment cards and phone numbers in their usual
forms. A bidirectional LSTM with a conditional random field on top is trained on windows
around such spans, some of them varied (other digits, a phone number without its plus).
It reads overlapping windows around every digit and every @, without which there is no
such data. Where windows overlap, their probabilities are averaged before spans are cut,
so a window's edge decides nothing. The network only adds spans that touch no pattern's
and whose numbers pass the same checks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
FOCUS = re.compile(r"[0-9@]")

#: Characters of a window and of the step between windows, which divides it in two.
WINDOW, STEP = 64, 32
#: Width of the network in each direction; tags are none, and begin and inside of each kind.
HIDDEN, TAGS = 24, 1 + 2 * len(KINDS)
#: Probability that every character of an added span must reach, and characters it must have.
SURE, SHORTEST = 0.9, 7
SYMBOLS = 99


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plausible(kind: str, value: str) -> bool:
    """Whether the numbers of a span can be what its kind says, in whatever form."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return "@" in value if kind == "email" else 10 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the patterns find, by start and order of kinds.

    Per kind, matches are leftmost and do not overlap; one that fails its check is dropped.
    """
    found, last = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, m.end(), "email"))
                last = m.end()
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def symbols(text: str) -> np.ndarray:
    """Network input of each character: printable ASCII as is, letters beyond it as one, the rest as another."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes > 191, 97, 98))


def window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a digit or @; each such character is in two of them."""
    tiles = {m.start() // STEP for m in FOCUS.finditer(text)}
    return sorted({STEP * (t + back) for t in tiles for back in (-1, 0)})


def cut_windows(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    """Rows of WINDOW symbols; 0 beyond either end of the text."""
    low = min(starts)
    padded = np.zeros(max(starts) + WINDOW - low, np.int64)
    first, last = max(low, 0), min(len(codes), max(starts) + WINDOW)
    padded[first - low:last - low] = codes[first:last]
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[np.array(starts) - low]


@dataclass
class Tagger:
    """Weights: per direction of input symbols, recurrence and bias (in one), then of the tags and their steps."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 3) -> Tagger:
        draw = np.random.default_rng(seed)
        weights = {"tags": draw.normal(0, 0.2, (2 * HIDDEN, TAGS)), "bias": np.zeros(TAGS), "steps": np.zeros((TAGS, TAGS))}
        for way in ("ahead", "back"):
            weights[f"in_{way}"] = draw.normal(0, 0.3, (SYMBOLS, 4 * HIDDEN))
            weights[f"in_{way}"][:, HIDDEN:2 * HIDDEN] += 0.5
            weights[f"re_{way}"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def recur(self, way: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Outputs, gates and cell states of one direction; time comes first."""
        length, count = codes.shape
        into, again = self.weights[f"in_{way}"][codes], self.weights[f"re_{way}"]
        out, cells = np.zeros((length + 1, count, HIDDEN), np.float32), np.zeros((length + 1, count, HIDDEN), np.float32)
        gates = np.empty((length, count, 4 * HIDDEN), np.float32)
        for t in range(length):
            raw = into[t] + out[t] @ again
            gate = gates[t]
            gate[:, :3 * HIDDEN] = 1 / (1 + np.exp(-raw[:, :3 * HIDDEN]))
            gate[:, 3 * HIDDEN:] = np.tanh(raw[:, 3 * HIDDEN:])
            enter, keep, show, new = np.split(gate, 4, axis=1)
            cells[t + 1] = keep * cells[t] + enter * new
            out[t + 1] = show * np.tanh(cells[t + 1])
        return out, gates, cells

    def unroll(self, way: str, codes: np.ndarray, states: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights, given those of its outputs."""
        out, gates, cells = states
        again = self.weights[f"re_{way}"]
        raw, after, cell = np.empty_like(gates), np.zeros_like(out[0]), np.zeros_like(out[0])
        for t in range(len(codes) - 1, -1, -1):
            enter, keep, show, new = np.split(gates[t], 4, axis=1)
            squashed, total = np.tanh(cells[t + 1]), slope[t] + after
            cell = cell + total * show * (1 - squashed**2)
            raw[t] = np.concatenate([cell * new * enter * (1 - enter), cell * cells[t] * keep * (1 - keep),
                                     total * squashed * show * (1 - show), cell * enter * (1 - new**2)], axis=1)
            cell = cell * keep
            after = raw[t] @ again.T
        into = np.zeros_like(self.weights[f"in_{way}"])
        np.add.at(into, codes.ravel(), raw.reshape(-1, 4 * HIDDEN))
        return {f"in_{way}": into, f"re_{way}": np.einsum("tbh,tbg->hg", out[:-1], raw, optimize=True)}

    def chain(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each tag's probability at each place, and the expected number of each step between tags."""
        scores = hidden @ self.weights["tags"] + self.weights["bias"]
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        move = np.exp(self.weights["steps"])
        front, back = np.empty_like(odds), np.ones_like(odds)
        front[0] = odds[0] / odds[0].sum(axis=1, keepdims=True)
        for t in range(1, len(odds)):
            front[t] = front[t - 1] @ move * odds[t]
            front[t] /= front[t].sum(axis=1, keepdims=True)
        for t in range(len(odds) - 2, -1, -1):
            back[t] = (odds[t + 1] * back[t + 1]) @ move.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        likely = front * back
        likely /= likely.sum(axis=2, keepdims=True)
        ahead = odds[1:] * back[1:]
        scale = np.einsum("tbi,ij,tbj->tb", front[:-1], move, ahead, optimize=True)
        pairs = move * np.einsum("tbi,tbj->ij", front[:-1] / scale[..., None], ahead, optimize=True)
        return likely, pairs

    def hidden(self, codes: np.ndarray) -> tuple[np.ndarray, tuple, tuple]:
        ahead, back = self.recur("ahead", codes), self.recur("back", codes[::-1])
        return np.concatenate([ahead[0][1:], back[0][:0:-1]], axis=2), ahead, back

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Windows x characters x kinds (0: none) for any number of windows."""
        out = np.empty((*windows.shape, 1 + len(KINDS)), np.float32)
        for at in range(0, len(windows), 512):
            likely = self.chain(self.hidden(windows[at:at + 512].T)[0])[0].transpose(1, 0, 2)
            out[at:at + 512, :, 0] = likely[..., 0]
            out[at:at + 512, :, 1:] = likely[..., 1::2] + likely[..., 2::2]
        return out

    def learn(self, windows: np.ndarray, tags: np.ndarray, rounds: int = 350, batch: int = 96, rate: float = 0.01) -> None:
        """Maximise the tags' log likelihood by Adam over random batches."""
        draw = np.random.default_rng(5)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            some = draw.integers(0, len(windows), batch)
            codes, told = windows[some].T, tags[some].T
            hidden, ahead, back = self.hidden(codes)
            likely, pairs = self.chain(hidden)
            slope = likely - np.eye(TAGS, dtype=np.float32)[told]
            seen = np.zeros((TAGS, TAGS), np.float32)
            np.add.at(seen, (told[:-1], told[1:]), 1)
            down = slope @ self.weights["tags"].T
            slopes = {"tags": np.einsum("tbh,tbk->hk", hidden, slope, optimize=True), "bias": slope.sum(axis=(0, 1)),
                      "steps": pairs - seen, **self.unroll("ahead", codes, ahead, down[..., :HIDDEN]),
                      **self.unroll("back", codes[::-1], back, down[::-1, :, HIDDEN:])}
            pace = rate * min(1.0, 2 - 2 * step / (rounds + 1))
            for name, value in slopes.items():
                mean, spread = moments[name]
                value = np.clip(value / batch, -1, 1)
                mean += 0.1 * (value - mean)
                spread += 0.01 * (value**2 - spread)
                self.weights[name] -= (pace * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
                                       ).astype(np.float32)


def varied(text: str, spans: list[tuple[int, int, str]], draw: np.random.Generator) -> tuple[str, list[tuple[int, int, str]]]:
    """A copy of a text in which spans have other digits and some phone numbers lack the plus."""
    parts, out, at, size = [], [], 0, 0
    for start, end, kind in spans:
        if start < at:
            continue
        value = re.sub("[0-9]", lambda _: str(draw.integers(10)), text[start:end])
        if kind == "phone" and draw.random() < 0.5:
            value = value[1:]
        parts += [text[at:start], value]
        size += start - at
        out.append((size, size + len(value), kind))
        size, at = size + len(value), end
    return "".join([*parts, text[at:]]), out


def train(documents: DataFrame, sample_rows: int = 1500, seed: int = 13,
          id_column: str = "doc_id", text_column: str = "text") -> Tagger | None:
    """Train on windows of about ``sample_rows`` documents with digits or @, drawn by a hash of their id.

    Each gives at most eight windows. Without such documents there is no network.
    """
    rows = (documents.select(F.xxhash64(F.lit(seed), F.col(id_column), F.length(text_column)).alias("draw"),
                             F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9@]")))
    total = rows.count()
    if not total:
        return None
    chance = min(1.0, sample_rows / total)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["draw"], batch["text"]):
                draw = np.random.default_rng(abs(key))
                spans = base_spans(text)
                for some, marked in ((text, spans), varied(text, spans, draw)):
                    tags = np.zeros(len(some), np.int64)
                    for start, end, kind in reversed(marked):
                        tags[start:end] = 2 + 2 * KINDS.index(kind)
                        tags[start] -= 1
                    starts = window_starts(some)
                    starts = draw.permutation(starts)[:4].tolist() if starts else []
                    if starts:
                        out += [(a.astype(np.uint8).tobytes(), b.astype(np.uint8).tobytes())
                                for a, b in zip(cut_windows(symbols(some), starts), cut_windows(tags, starts))]
            yield pd.DataFrame(out, columns=["codes", "tags"])

    table = (rows.where(F.pmod("draw", F.lit(1 << 30)) < int(chance * (1 << 30)) + 1)
             .mapInPandas(label, "codes binary, tags binary").toPandas().sort_values(["codes", "tags"]))
    if table.empty:
        return None
    tagger = Tagger.fresh()
    tagger.learn(*(np.frombuffer(b"".join(table[c]), np.uint8).reshape(-1, WINDOW).astype(np.int64) for c in ("codes", "tags")))
    return tagger


def added_spans(texts: list[str], tagger: Tagger) -> dict[int, list[tuple[int, int, str]]]:
    """Spans that the network finds, by place of the text."""
    cut, places = [], []
    for i, text in enumerate(texts):
        if starts := window_starts(text):
            cut.append(cut_windows(symbols(text), starts))
            places += [(i, start // STEP) for start in starts]
    if not cut:
        return {}
    likely = tagger.probabilities(np.concatenate(cut))
    tiles: dict[tuple[int, int], list[np.ndarray]] = {}
    for (i, tile), window in zip(places, likely):
        tiles.setdefault((i, tile), []).append(window[:STEP])
        tiles.setdefault((i, tile + 1), []).append(window[STEP:])
    found: dict[int, list[tuple[int, int, str]]] = {}
    keys = sorted(tiles)
    merged = np.concatenate([np.mean(tiles[k], axis=0) for k in keys])
    kind = np.where(merged.max(axis=1) >= SURE, merged.argmax(axis=1), 0)
    text_of = np.repeat([i for i, _ in keys], STEP)
    place = np.repeat([STEP * t for _, t in keys], STEP) + np.tile(np.arange(STEP), len(keys))
    new = np.r_[True, (np.diff(kind) != 0) | (np.diff(text_of) != 0) | (np.diff(place) != 1)]
    edges = np.r_[np.flatnonzero(new), len(kind)]
    for a, b in zip(edges[:-1], edges[1:]):
        if kind[a] and b - a >= SHORTEST and place[a] >= 0 and place[b - 1] < len(texts[text_of[a]]):
            found.setdefault(int(text_of[a]), []).append((int(place[a]), int(place[b - 1]) + 1, KINDS[kind[a] - 1]))
    return found


def all_spans(texts: pd.Series, tagger: Tagger | None) -> list[list[dict]]:
    """Spans of each text, by start and order of kinds: what the patterns find, and what the network adds."""
    out = [[] for _ in texts]
    some = [(i, t) for i, t in enumerate(texts) if t and FOCUS.search(t)]
    for at in range(0, len(some), 500):
        part = some[at:at + 500]
        more = added_spans([t for _, t in part], tagger) if tagger else {}
        for j, (i, text) in enumerate(part):
            base = base_spans(text)
            new = [s for s in more.get(j, []) if plausible(s[2], text[s[0]:s[1]])
                   and all(s[1] <= a or b <= s[0] for a, b, _ in base)]
            both = [(*s, False) for s in base] + [(*s, True) for s in new]
            both.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
            out[i] = [{"kind": k, "start": a, "end": b, "added": n} for a, b, k, n in both]
    return out


def masked(text: str | None, spans: Iterable[dict]) -> str | None:
    """A text with every span replaced by its kind in brackets."""
    parts, at = [], 0
    for s in spans if text else []:
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]]) if at else text


def find(documents: DataFrame, tagger: Tagger | None, text_column: str = "text") -> DataFrame:
    """Add ``spans`` to every row: kind, start, end (characters, end exclusive) and whether the network added it.

    Spans are sorted by start and order of kinds. Null and empty texts have none. A
    column already named ``spans`` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, added: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(all_spans(texts, sent.value))

    kept = [c for c in documents.columns if c != "spans"]
    return documents.select(*kept, spans(F.col(text_column)).alias("spans"))


def mask(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every span of ``find`` in the text by its kind in brackets and drop ``spans``."""
    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([masked(text, marks) for text, marks in zip(texts, spans)])

    columns = [c for c in found.columns if c != "spans"]
    return found.select(*[replaced(text_column, "spans").alias(c) if c == text_column else F.col(c) for c in columns])


def find_and_mask(documents: DataFrame, tagger: Tagger | None, text_column: str = "text") -> DataFrame:
    """What ``mask`` makes of ``find``, in one pass: a task sends its texts once, to one Python worker instead of two."""
    sent = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(masked, texts, all_spans(texts, sent.value))))

    columns = [c for c in documents.columns if c != "spans"]
    return documents.select(*[replaced(text_column).alias(c) if c == text_column else F.col(c) for c in columns])

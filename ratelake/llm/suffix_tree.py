"""Language-model scores by probabilistic suffix trees.

A text is a row of words and one end. The upper tree predicts a word from the words before
it, as many of them as the tree knows as a context. A context is kept when it was seen a
fixed number of times and its next-word distribution differs from that of the next shorter
one, by their divergence. Distributions are smoothed with the shorter context's, and that
of the empty context with a lower tree of the same kind, which spells words byte by byte,
so no word is impossible. All counts come from every training word.

The upper tree grows with the corpus and is never stored or sent as a whole. Every word of
every text goes, with the words before it, to the group of its context. A group holds whole
branches of the tree: it counts them, grows them, scores its words and returns sums by text.
Contexts too frequent for one group are counted beforehand, and each group below them gets
their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratelake.llm.repeats import FACTOR, mixed

#: Longest context of the lower tree in bytes (with the next byte it fills a 64-bit key).
DEPTH = 7
#: Least share of all training bytes that a context must follow. It bounds the lower tree:
#: at most 1 / LEAST_SHARE contexts of each length.
LEAST_SHARE = 5e-6
#: Least divergence from the shorter context, in nats per occurrence and over all.
LEAST_DIVERGENCE, LEAST_GAIN = 0.002, 10.0
#: Longest context of the upper tree in words, and how often a context must have been seen.
WORDS, LEAST_TIMES = 4, 50
#: Most words at all that are sent to all tasks, the most frequent ones. What is known of others is joined.
SENT_WORDS = 200_000
#: Tokens in a group on average. Contexts of more than twice as many are spread over several groups.
GROUP_TOKENS = 750_000
#: Bits at most of the filter of words that are frequent enough for contexts, and bits for each key in smaller ones.
FILTER_BITS, KEY_BITS = 1 << 27, 64
#: Words a worker remembers or counts before it starts afresh, tokens dealt at once, and words spelled at once.
REMEMBERED_WORDS, TOKENS, SPELLED = 400_000, 750_000, 100_000
#: Texts split into words at once.
TEXTS = 200
PRIOR, SPACE = 0.1, b" "


def context_counts(words: list[bytes], times: np.ndarray, only: int | None = None,
                   frequent: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per context length: keys (context bytes and the next one) and how often they occur.

    With ``only``, of that length alone, and of contexts whose next shorter one is among the
    sorted ``frequent`` ones.
    """
    text = np.frombuffer(b"".join(SPACE + w + SPACE for w in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    inner = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weight, key = np.repeat(times, lengths), text
    for size in range(DEPTH + 1):
        if size:
            key = key.copy()
            key[size:] |= text[:-size] << np.uint64(8 * size)
        if only not in (None, size):
            continue
        usable = inner >= max(size, 1)
        if size and frequent is not None:
            shorter = key[usable] >> np.uint64(8) & np.uint64((1 << 8 * (size - 1)) - 1)
            place = np.minimum(np.searchsorted(frequent, shorter), len(frequent) - 1)
            usable[usable] = frequent[place] == shorter
        found, place = np.unique(key[usable], return_inverse=True)
        yield size, found.view(np.int64), np.bincount(place, weight[usable]).astype(np.int64)


@dataclass
class Node:
    """Log10 probabilities of the next bytes seen after a context, and the cost to fall back for others."""

    seen: dict[int, float]
    fall: float
    shorter: bytes


@dataclass
class Speller:
    """The lower tree: words by their bytes."""

    nodes: dict[bytes, Node]
    moves: dict[tuple[bytes, int], bytes] = field(default_factory=dict, repr=False)

    def after(self, state: bytes, byte: int) -> bytes:
        """The longest known context that ends a known one and the byte after it."""
        longer = (state + bytes([byte]))[-DEPTH:]
        while longer not in self.nodes:
            longer = longer[1:]
        self.moves[state, byte] = longer
        return longer

    def word(self, word: bytes) -> float:
        """Log10 probability to spell the word and stop; the empty word is the text's end."""
        nodes, moves, total, state = self.nodes, self.moves, 0.0, self.after(b"", SPACE[0])
        for byte in word + SPACE:
            node = nodes[state]
            while (value := node.seen.get(byte)) is None:
                total += node.fall
                node = nodes[node.shorter]
            total += value
            state = moves.get((state, byte)) or self.after(state, byte)
        return total


def grow(sizes: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Speller:
    """Build the tree, shortest contexts first; a kept context keeps its shorter ones too.

    A context's distribution is its counts plus, as often as it saw different next bytes,
    the distribution of the next shorter context.
    """
    contexts: dict[bytes, dict[int, int]] = {b"": {}}
    for size, key, count in zip(sizes.tolist(), keys.view(np.uint64).tolist(), counts.tolist()):
        text = key.to_bytes(8, "big")
        contexts.setdefault(text[7 - size:7], {})[text[7]] = count
    smooth: dict[bytes, tuple[dict[int, float], float]] = {}
    kept = {b""}

    def chance(context: bytes, byte: int) -> float:
        share = 1.0
        while byte not in smooth[context][0]:
            share *= smooth[context][1]
            context = context[1:]
        return share * smooth[context][0][byte]

    for context in sorted(contexts, key=len):
        times = contexts[context]
        total, kinds = sum(times.values()), max(1, len(times))
        rest = kinds / (total + kinds)
        if not context:
            smooth[context] = {b: times.get(b, 0) / (total + kinds) + rest / 256 for b in range(256)}, 1.0
            continue
        below = {b: chance(context[1:], b) for b in times}
        own = {b: n / (total + kinds) + rest * below[b] for b, n in times.items()}
        smooth[context] = own, rest
        divergence = (sum(p * np.log(p / below[b]) for b, p in own.items())
                      + rest * max(0.0, 1 - sum(below.values())) * np.log(rest))
        if divergence >= LEAST_DIVERGENCE and divergence * total >= LEAST_GAIN:
            kept.update(context[i:] for i in range(len(context)))
    return Speller({c: Node({b: float(np.log10(p)) for b, p in smooth[c][0].items()},
                               float(np.log10(smooth[c][1])), c[1:]) for c in kept})


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lowered, then the end, written as an empty word."""
    return [*(text or b"").lower().split(), b""]


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the ``usable`` texts (``times``) and in all (``uses``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            return pd.concat([pd.DataFrame({"word": list(found), "times": [n * usable for n in found.values()],
                                            "uses": list(found.values())}) for usable, found in enumerate(both)])

        both = Counter(), Counter()
        for batch in batches:
            for text, usable in zip(batch["text"], batch["usable"].astype(int)):
                both[usable].update(tokens(text))
                if len(both[usable]) > REMEMBERED_WORDS:
                    yield counted()
                    both = Counter(), Counter()
        yield counted()

    return (texts.select("text", "usable").mapInPandas(count, "word binary, times long, uses long")
            .groupBy("word").agg(F.sum("times").alias("times"), F.sum("uses").alias("uses")))


def spelled_counts(counts: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """(``key``, ``times``) of the contexts of ``size`` bytes that make one of the ``frequent`` contexts longer."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            table = pd.concat(waiting)
            (_, keys, times), = context_counts(list(table["word"]), table["times"].to_numpy(), size, frequent)
            return pd.DataFrame({"key": keys, "times": times})

        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SPELLED:
                yield counted()
                waiting = []
        if waiting:
            yield counted()

    return counts.mapInPandas(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def train_speller(counts: DataFrame) -> Speller:
    """Grow the lower tree from word counts, one length after the other.

    A context is no more frequent than the next shorter one, so only those of frequent ones
    are counted. What reaches the driver is bounded by LEAST_SHARE.
    """
    symbols = counts.agg(F.sum(F.col("times") * (F.length("word") + 1))).first()[0] or 0
    frequent, found = np.zeros(1, np.uint64), []
    for size in range(DEPTH + 1):
        table = (spelled_counts(counts, size, frequent).groupBy(F.shiftrightunsigned("key", 8).alias("context"))
                 .agg(F.sum("times").alias("total"), F.collect_list(F.struct("key", "times")).alias("next"))
                 .where(F.col("total") >= LEAST_SHARE * symbols).select("context", F.inline("next")).toPandas())
        if table.empty:
            break
        frequent = np.unique(table["context"].to_numpy(np.int64).view(np.uint64))
        found.append(table.assign(size=size))
    if not found:
        return grow(*np.zeros((3, 0), np.int64))
    table = pd.concat(found)
    return grow(*(table[c].to_numpy(np.int64) for c in ("size", "key", "times")))


def word_hash(word: bytes) -> int:
    """The value of Spark's ``xxhash64``, unsigned."""
    return xxhash.xxh64_intdigest(word, seed=42)


#: Set in the keys of all words, so that they differ from the numbers of common ones.
TOP = np.uint64(1 << 63)
#: Numbers that stand for no word and for the start of a text; those of common words follow.
NONE, START, COMMON = np.uint64(0), np.uint64(1), 2


def word_key(word: Column) -> Column:
    return F.xxhash64(word).bitwiseOR(F.lit(-2**63))


class Vocabulary(dict):
    """Code of each word: the number of a common one, and the key of any other."""

    def __init__(self, common: list[bytes]):
        super().__init__()
        self.common = common
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.update(zip(self.common, range(COMMON, COMMON + len(self.common))))

    def __missing__(self, word: bytes) -> int:
        code = self[word] = word_hash(word) | int(TOP)
        return code

    def of(self, texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of the tokens of some texts in one row, and the tokens per text."""
        if len(self) > len(self.common) + REMEMBERED_WORDS:
            self.restart()
        words, sizes = [], []
        for text in texts:
            own = tokens(text)
            words += own
            sizes.append(len(own))
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words)), np.array(sizes, np.int64)


def filter_of(keys: DataFrame) -> np.ndarray:
    """Bits set for the ``key`` values of a table, 64 to a number. Others may share them. Few keys get a short filter."""
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    table = (keys.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    used = int(np.bitwise_count(bits).sum())
    while len(bits) > 1 and 32 * len(bits) >= KEY_BITS * used:
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return bits[(keys >> np.uint64(6)) & np.uint64(len(bits) - 1)] >> (keys & np.uint64(63)) & np.uint64(1) == 1


@dataclass
class Known:
    """What all tasks know: common words, which words contexts may have, and where words go.

    ``keys``, ``times`` and ``chances`` (log10) go by the number of a word. The words after one
    of the ``large`` contexts (sorted hashes) go to ``slices`` groups from ``first`` on.
    """

    words: list[bytes]
    keys: np.ndarray
    times: np.ndarray
    chances: np.ndarray
    frequent: np.ndarray
    groups: int
    large: np.ndarray = field(default_factory=lambda: np.array([2**64 - 1], np.uint64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    slices: np.ndarray = field(default_factory=lambda: np.ones(1, np.int64))

    def keys_of(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes < TOP, self.keys[np.where(codes < TOP, codes, NONE).astype(np.int64)], codes)

    def longer(self, contexts: np.ndarray, older: np.ndarray) -> np.ndarray:
        """Hashes of contexts with one older word more."""
        return mixed(contexts * np.uint64(FACTOR) + self.keys_of(older))

    def find_large(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.large, contexts)
        return self.large[place] == contexts, place

    def add_large(self, contexts: np.ndarray, uses: np.ndarray, most: int, within: np.ndarray | None = None) -> None:
        """Spread contexts over groups, those of a longer one ``within`` the groups of the next shorter one."""
        first, room = np.zeros(len(contexts), np.int64), np.full(len(contexts), self.groups)
        if within is not None:
            place = self.find_large(within)[1]
            first, room = self.first[place], self.slices[place]
        slices = np.minimum(room, -(-uses // most))
        spare = room - slices + 1 if within is not None else room
        first = first + (mixed(contexts) % spare.astype(np.uint64)).astype(np.int64)
        order = np.argsort(large := np.r_[contexts, self.large])
        self.large, self.first, self.slices = (
            large[order], np.r_[first, self.first][order], np.r_[slices, self.slices][order])

    def groups_of(self, rows: np.ndarray, home: np.ndarray) -> np.ndarray:
        """The group of each token: by its shortest context that is not large, or by ``home`` if it has none."""
        home, first, slices = home.copy(), np.zeros(len(home), np.int64), np.full(len(home), self.groups)
        at, context = np.arange(len(home)), np.zeros(len(home), np.uint64)
        for older in rows[1:]:
            going = older[at] != NONE
            at = at[going]
            context = self.longer(context[going], older[at])
            large, place = self.find_large(context)
            home[at[~large]] = context[~large]
            at, context, place = at[large], context[large], place[large]
            first[at], slices[at] = self.first[place], self.slices[place]
        return (first + (home % slices.astype(np.uint64)).astype(np.int64)) % self.groups


def windows(batches: Iterator[pd.DataFrame], known: Known) -> Iterator[tuple[np.ndarray, ...]]:
    """Marks, usable flags and sizes of some texts, and per token its group, its code and those of the words before it.

    Of the words before it only those count that are frequent enough for a context, up to the first that is not.
    """
    def joined() -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(parts, axis=-1) for parts in zip(*waiting))

    vocabulary, waiting, size = Vocabulary(known.words), [], 0
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            part = batch.iloc[at:at + TEXTS]
            words, sizes = vocabulary.of(part["text"])
            marks = part["mark"].to_numpy(np.int64).view(np.uint64)
            inner = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            before, rows, rare = words.copy(), [words], words >= TOP
            before[~rare] *= known.times[words[~rare].view(np.int64)] >= LEAST_TIMES
            before[rare] *= may_have(known.frequent, words[rare])
            for length in range(1, WORDS + 1):
                older = np.r_[np.zeros(length, np.uint64), before[:-length]][:len(words)]
                older[inner == length - 1] = START
                older[(inner < length - 1) | (rows[-1] == NONE)] = NONE
                rows.append(older)
            rows = np.array(rows)
            groups = known.groups_of(rows, mixed(np.repeat(marks, sizes) * np.uint64(FACTOR) + inner.astype(np.uint64)))
            waiting.append((marks, part["usable"].to_numpy(bool), sizes, groups, rows))
            size += len(words)
            if size > TOKENS:
                yield joined()
                waiting, size = [], 0
    if waiting:
        yield joined()


def deal(texts: DataFrame, known: Known) -> DataFrame:
    """All tokens by ``group``, many to a row: the marks of their texts, twice the tokens of each plus its flag, and their windows."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for marks, usable, sizes, groups, rows in windows(batches, sent.value):
            order = np.argsort(groups, kind="stable")
            text, rows = np.repeat(np.arange(len(sizes)), sizes)[order], rows[:, order]
            found, starts = np.unique(groups[order], return_index=True)
            packed = []
            for group, start, end in zip(found.tolist(), starts, np.r_[starts[1:], len(order)]):
                own, times = np.unique(text[start:end], return_counts=True)
                numbers = np.concatenate([marks[own], (2 * times + usable[own]).astype(np.uint64), rows[:, start:end].ravel()])
                # Equal bytes of neighbours side by side, most of them zero.
                planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
                packed.append((group, len(own), end - start, pa.compress(planes, "zstd", asbytes=True)))
            yield pd.DataFrame(packed, columns=["group", "texts", "size", "packed"])

    return texts.select("mark", "text", "usable").mapInPandas(pack, "group int, texts int, size int, packed binary")


def unpack(texts: int, size: int, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    length = 2 * texts + (WORDS + 1) * size
    planes = np.frombuffer(pa.decompress(packed, 8 * length, "zstd"), np.uint8).reshape(8, length)
    numbers = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return numbers[:texts], numbers[texts:2 * texts], numbers[2 * texts:].reshape(WORDS + 1, size)


def rare_words(texts: DataFrame, known: Known) -> DataFrame:
    """(``group``, ``below``) of the keys of words that are not common."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for *_, groups, rows in windows(batches, sent.value):
            rare = rows[0] >= TOP
            yield pd.DataFrame({"group": groups[rare], "below": rows[0][rare].view(np.int64)}).drop_duplicates()

    return texts.select("mark", "text", "usable").mapInPandas(ask, "group int, below long")


def followers(texts: DataFrame, known: Known, length: int) -> DataFrame:
    """How often each word follows each large context of ``length`` words, and how often each longer context occurs.

    The word is given by ``below``, its key after the next shorter context, and a longer context by its hash.
    """
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for _, usable, sizes, _, rows in windows(batches, known):
            usable, context, key = np.repeat(usable, sizes), np.zeros(rows.shape[1], np.uint64), known.keys_of(rows[0])
            for depth in range(1, length + 1):
                going = rows[depth] != NONE
                usable, key, context, rows = usable[going], key[going], context[going], rows[:, going]
                context = known.longer(context, rows[depth])
                going = known.find_large(context)[0]
                usable, key, context, rows = usable[going], key[going], context[going], rows[:, going]
                below, key = key, key ^ context
            found = [(context[usable], below[usable], False)]
            if length < WORDS:
                going = rows[length + 1] != NONE
                found.append((context[going], known.longer(context[going], rows[length + 1][going]), True))
            for context, below, is_longer in found:
                _, first, times = np.unique(context ^ below, return_index=True, return_counts=True)
                yield pd.DataFrame({"context": context[first].view(np.int64), "below": below[first].view(np.int64),
                                    "times": times, "is_longer": is_longer})

    return (texts.select("mark", "text", "usable").mapInPandas(count, "context long, below long, times long, is_longer boolean")
            .groupBy("context", "below", "is_longer").agg(F.sum("times").alias("times")))


def count_large(texts: DataFrame, known: Known, uses: np.ndarray, most: int) -> DataFrame | None:
    """Find the contexts of more than ``most`` tokens, and send what follows them to all groups of theirs.

    ``uses`` goes by the number of a word. Returns (``group``, ``length``, ``context``, ``below``, ``times``).
    """
    spark, given = texts.sparkSession, None
    numbers = np.flatnonzero(uses > most)
    contexts = known.longer(np.zeros(len(numbers), np.uint64), numbers.astype(np.uint64))
    known.add_large(contexts, uses[numbers], most)
    for length in range(1, WORDS + 1):
        if not len(contexts):
            break
        place = known.find_large(contexts)[1]
        ranges = spark.createDataFrame(pd.DataFrame({
            "context": contexts.view(np.int64), "first": known.first[place], "slices": known.slices[place]}))
        table = followers(texts, known, length).checkpoint()
        rows = table.where("not is_longer").join(F.broadcast(ranges), "context").select(
            F.explode(F.sequence("first", F.col("first") + F.col("slices") - 1)).alias("group"),
            F.lit(length).alias("length"), "context", "below", "times")
        rows = rows.withColumn("group", (F.col("group") % known.groups).cast("int"))
        given = given.union(rows) if given else rows
        longer = table.where(F.col("is_longer") & (F.col("times") > most)).toPandas()
        contexts = longer["below"].to_numpy(np.int64).view(np.uint64)
        known.add_large(contexts, longer["times"].to_numpy(np.int64), most, longer["context"].to_numpy(np.int64).view(np.uint64))
    return given


def score_groups(dealt: DataFrame, given: DataFrame, known: Known, whole: float) -> DataFrame:
    """Grow the branches of each group and score its tokens; sums by ``mark``.

    ``given`` has what a group cannot count: ``times`` and ``chance`` (log10) of its rare words, with
    length 0, and ``times`` of the words after large contexts.
    """
    sent = dealt.sparkSession.sparkContext.broadcast(known)

    def grow_and_score(dealt: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        known = sent.value
        if dealt.empty:
            return pd.DataFrame({c: [] for c in ("mark", "tokens", "known", "base", "score")})
        marks, texts, rows = (np.concatenate(parts, axis=-1) for parts in zip(
            *map(unpack, dealt["texts"], dealt["size"], dealt["packed"])))
        text = np.repeat(np.arange(len(texts)), (texts >> np.uint64(1)).astype(np.int64))
        usable = (texts & np.uint64(1) == 1)[text]
        given = {length: own for length, own in given.groupby("length")} | {None: given.iloc[:0]}
        is_common = rows[0] < TOP
        number = np.where(is_common, rows[0], NONE).astype(np.int64)
        times, score, key = known.times[number], known.chances[number], known.keys_of(rows[0])
        # Log10 chances of words by key, at first in the empty context.
        rare = given.get(0, given[None])
        keys = np.r_[known.keys, rare["below"].to_numpy(np.int64).view(np.uint64)]
        order = np.argsort(keys)
        keys, chances = keys[order], np.r_[known.chances, rare["chance"].to_numpy(float)][order]
        place = np.searchsorted(keys, key[~is_common])
        times[~is_common] = np.r_[known.times, rare["times"].to_numpy(float)][order][place]
        score[~is_common] = chances[place]
        base = np.log10((times + PRIOR) / whole)
        at, context = np.arange(len(text)), np.zeros(len(text), np.uint64)
        for length, older in enumerate(rows[1:], 1):
            at, context, key = (x[older[at] != NONE] for x in (at, context, key))
            context = known.longer(context, older[at])
            key = key ^ context
            # What follows a context, by key: counted here, or given for large ones.
            here = np.flatnonzero(usable[at] & ~known.find_large(context)[0])
            _, first, seen = np.unique(key[here], return_index=True, return_counts=True)
            more = given.get(length, given[None])
            after, below = (more[c].to_numpy(np.int64).view(np.uint64) for c in ("context", "below"))
            first, known_under = here[first], chances[np.searchsorted(keys, below)]
            keys, seen = np.r_[key[first], after ^ below], np.r_[seen, more["times"].to_numpy(np.int64)]
            under = 10 ** np.r_[score[at[first]], known_under]
            contexts, place = np.unique(np.r_[context[first], after], return_inverse=True)
            if not len(contexts):
                break
            total, kinds = np.bincount(place, seen), np.bincount(place)
            rest = kinds / (total + kinds)
            own = (seen + kinds[place] * under) / (total + kinds)[place]
            divergence = (np.bincount(place, own * np.log(own / under))
                          + rest * np.maximum(0, 1 - np.bincount(place, under)) * np.log(rest))
            kept = (total >= LEAST_TIMES) & (divergence >= LEAST_DIVERGENCE) & (divergence * total >= LEAST_GAIN)
            order = np.argsort(keys)
            keys, chances = keys[order], np.log10(np.where(kept[place], own, under))[order]
            # A context that is not kept predicts like the next shorter one.
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            going = (contexts[place] == context) & (total[place] >= LEAST_TIMES)
            at, context, key, place = at[going], context[going], key[going], place[going]
            found = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            score[at] = np.where(keys[found] == key, chances[found], score[at] + np.where(kept, np.log10(rest), 0.0)[place])
        sums = {"tokens": None, "known": times > 0, "base": base, "score": score}
        return pd.DataFrame({"mark": marks.view(np.int64)} | {
            name: np.bincount(text, values, len(texts)) for name, values in sums.items()}).astype({"tokens": int, "known": int})

    return (dealt.groupBy("group").cogroup(given.groupBy("group"))
            .applyInPandas(grow_and_score, "mark long, tokens long, known long, base double, score double")
            .groupBy("mark").agg(*(F.sum(c).alias(c) for c in ("tokens", "known", "base", "score"))))


def score(documents: DataFrame, usable: Column, id_column: str = "doc_id", text_column: str = "text",
          group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Score every text by trees learned from the rows where ``usable`` holds.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed frequencies of single words) and
    ``score`` (by the trees). Null and empty texts are one end. Rows that share an id are
    parts of one document and come back as one, with their sums; an empty table gives no
    rows; without training rows words are only spelled. Other columns are ignored.
    ``group_tokens`` bounds the memory of a task and alters no score.
    """
    whole_number = isinstance(documents.schema[id_column].dataType, IntegralType)
    mark = F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63)) if whole_number else F.xxhash64(id_column)
    texts = documents.select(F.col(id_column).alias("id"), mark.alias("mark"), F.col(text_column).cast("binary").alias("text"),
                             F.coalesce(usable, F.lit(False)).alias("usable"))
    counts = word_counts(texts).checkpoint()
    all_tokens, kinds, all_uses = (x or 0 for x in counts.agg(
        F.sum("times"), F.count_if(F.col("times") > 0), F.sum("uses")).first())
    lower = documents.sparkSession.sparkContext.broadcast(train_speller(counts.where("times > 0")))
    spell = F.pandas_udf(lambda words: pd.Series([lower.value.word(w) for w in words], dtype=float), "double")
    # Words never learned may be too long for their chance to be a number other than its logarithm.
    spelled, smooth, total = F.col("spelled"), max(kinds, 1), max(all_tokens + kinds, 1)
    chance = (F.when(F.col("times") > 0, F.log10((F.col("times") + smooth * F.pow(F.lit(10.0), spelled)) / total))
              .otherwise(spelled + float(np.log10(smooth / total))))
    by_uses = counts.groupBy("uses").count().toPandas().sort_values("uses", ascending=False)
    is_common = F.col("uses") > int(by_uses["uses"][by_uses["count"].cumsum() > SENT_WORDS].max() if (
        by_uses["count"].sum() > SENT_WORDS) else 0)
    words = (counts.withColumn("spelled", spell("word"))
             .select("word", word_key(F.col("word")).alias("below"), "times", "uses", chance.alias("chance")))
    common = words.where(is_common).toPandas().sort_values(["uses", "word"], ascending=[False, True])
    names = [bytes(word) for word in common["word"]]
    by_number = lambda column, start=0: np.r_[[0, start], common[column].to_numpy()]
    known = Known(names, np.array([0, word_hash(SPACE) | int(TOP), *(word_hash(w) | int(TOP) for w in names)], np.uint64),
                  by_number("times").astype(float), by_number("chance").astype(float),
                  filter_of(counts.where(F.col("times") >= LEAST_TIMES).select(word_key(F.col("word")).alias("key"))),
                  max(1, -(-all_uses // group_tokens)))
    # Every text has one start and one end.
    starts = dict(zip(names, common["uses"])).get(b"", 0)
    large = count_large(texts, known, by_number("uses", starts).astype(np.int64), 2 * group_tokens)
    asked = rare_words(texts, known)
    if large:
        sent = F.broadcast(counts.where(is_common).select(word_key(F.col("word")).alias("below")))
        asked = asked.unionByName(large.where("length = 1").select("group", "below").join(sent, "below", "left_anti"))
    given = asked.join(words.where(~is_common), "below").select(
        "group", F.lit(0).alias("length"), F.lit(0).cast("long").alias("context"), "below", "times", "chance")
    if large:
        given = given.union(large.withColumn("chance", F.lit(0.0)))
    sums = score_groups(deal(texts, known), given, known, all_tokens + PRIOR * (kinds + 1))
    return texts.select("id", "mark").distinct().join(sums, "mark").select(
        F.col("id").alias(id_column), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")

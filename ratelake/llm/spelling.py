"""Spelling variants: words one edit apart, found by asymmetric q-chunks.

The shorter word of a pair (or either, if both are as long) contributes two disjoint
chunks, its halves. One edit leaves one of them whole. The longer word contributes its
positional grams: the pieces that such a chunk can be in it, at the same place or one
further. Equal pieces make candidates, which are then verified.

Many words share a half ("inter", "under"), so that a chunk never stands alone: the edit
lies in the other half, and leaves one half of that whole by the same rule. Both pieces
are the join key, so that no key gathers all words of a common beginning or ending.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = r"A-Za-zÀ-ÿ"


def letter_runs(documents: DataFrame, least: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``word``): every run of Latin letters of at least ``least``, with A-Z in lower case."""
    runs = F.regexp_extract_all(text_column, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return (documents.select(F.col(id_column), F.explode(runs).alias("run"))
            .select(id_column, F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")))


def pieces(word: Column, size: Column, shift: int) -> Column:
    """The four keys by which ``word`` meets words of ``size`` characters, ``shift`` shorter than itself.

    One for each quarter of ``size`` characters that may hold the edit: the half without
    it (the chunk) and the quarter beside it. What lies behind the edit starts ``shift`` later.
    """
    half = F.shiftright(size, 1)
    cuts = [F.lit(0), F.shiftright(half, 1), half, half + F.shiftright(size - half, 1), size]

    def piece(part: int, edited: int) -> Column:
        return F.substring(word, cuts[part] + (shift if part > edited else 0) + 1, cuts[part + 1] - cuts[part])

    def key(edited: int) -> Column:
        other = 0 if edited > 1 else 2
        chunk = F.concat(piece(other, edited), piece(other + 1, edited))
        return F.struct(size.alias("size"), F.lit(edited).alias("edited"), chunk.alias("chunk"),
                        piece(edited ^ 1, edited).alias("beside"))

    return F.array(*map(key, range(4)))


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) of distinct words that differ by one inserted, deleted or replaced character, both ways."""
    size = F.char_length("word")
    chunks = words.select(F.explode(pieces(F.col("word"), size, 0)).alias("key"), F.col("word").alias("short"))
    grams = words.select(F.explode(F.array_union(pieces(F.col("word"), size, 0), pieces(F.col("word"), size - 1, 1))).alias("key"),
                         F.col("word").alias("long"))
    one_way = (chunks.join(grams, "key")
               .where((F.char_length("short") < F.char_length("long")) | (F.col("short") < F.col("long")))
               .where(F.levenshtein("short", "long", 1) == 1)
               .select("short", "long").distinct())
    return one_way.select(F.explode(F.array(F.struct(F.col("short").alias("word"), F.col("long").alias("near")),
                                            F.struct(F.col("long").alias("word"), F.col("short").alias("near")))).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where the steps from ``word`` to ``form`` end. Each pass doubles the steps taken."""
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        now = after.drop("moved")
        if after.where("moved").isEmpty():
            return now


def variants(words: DataFrame, least_size: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the spelling variants of a table of ``word`` occurrences.

    One row per distinct word of at least ``least_size`` characters and ``least_count``
    occurrences: ``n`` of them, ``n_near`` words one edit away, and its ``form``, the most
    frequent of those (of ties the first in code-point order), if that one occurs at least
    ``times`` as often; ``form_n`` times. ``root`` is where forms lead in the end, the word
    itself if it has none. Null words count nowhere; an empty table gives no rows. Other
    columns are ignored.
    """
    if times < 2 or least_size < 4:
        raise ValueError("forms must be more frequent than their variants, and words have four characters to be cut")
    counted = (words.where(F.char_length("word") >= least_size).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= least_count)).checkpoint()
    near = near_pairs(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= times * F.col("n")
    chosen = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.col1")).alias("form_n")).checkpoint()
    ends = roots(chosen.where("form is not null"))
    return chosen.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

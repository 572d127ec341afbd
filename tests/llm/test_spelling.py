"""Spelling variants against all pairs of made-up words."""

import random
import re
from collections import Counter

import pytest

from ratelake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:]


@pytest.fixture(scope="module")
def words():
    draw, found = random.Random(4), Counter()
    for stem in ("intern", "internet", "élégance", "aaaaaa", "abababab", "x" * 300):
        found[stem] += 200
        for _ in range(60):
            word = stem
            for _ in range(draw.choice([1, 1, 2])):
                at = draw.randrange(len(word) + 1)
                word = word[:at] + draw.choice(["", "a", "b", "é", "n"]) + word[at + draw.randint(0, 1):]
            found[word] += draw.choice([1, 5, 7, 36])
    return found


def expected(found):
    n = {w: c for w, c in found.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v.encode()), default=None) for w in n}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants(spark, words):
    rows = [(w, i) for w, c in words.items() for i in range(c)] + [(None, 1), ("", 2)]
    table = spark.createDataFrame(rows, "word string, near int").withColumnRenamed("near", "form")
    found = spelling.variants(table).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected(words)
    assert len(found) == len(expected(words))


def test_forms_lead_on(spark):
    rows = [("planets", 5), ("planet", 30), ("planer", 160), ("player", 900)]
    table = spark.createDataFrame([(w,) for w, n in rows for _ in range(n)], "word string")
    assert {r["word"]: (r["form"], r["root"]) for r in spelling.variants(table).collect()} == {
        "planets": ("planet", "player"), "planet": ("planer", "player"), "planer": ("player", "player"), "player": (None, "player")}


def test_letter_runs(spark):
    texts = [(1, "Don't STOP Éa×é, straße_Ωmega"), (2, None), (3, ""), (4, "ab" * 50_000)]
    documents = spark.createDataFrame([(*t, "w") for t in texts], "doc_id long, text string, word string")
    expect = sorted((i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in texts for w in re.findall("[A-Za-zÀ-ÿ]{3,}", t or ""))
    assert sorted(map(tuple, spelling.letter_runs(documents, 3).collect())) == expect


def test_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).isEmpty()

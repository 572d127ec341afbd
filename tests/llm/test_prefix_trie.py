"""The prefix trie against plain dictionaries, on conversations made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratelake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, mark int"


@pytest.fixture(scope="module")
def turns():
    draw, rows = random.Random(6), []
    for conv in range(80):
        for turn in range(draw.choice([1, 2, 5, 9])):
            rows.append((conv, turn * 3 if turn else None, draw.choice(["user", None]), draw.choice(["hi", "yes", "", None]), "x", 1))
    long = [(draw.choice(["user", "tool"]), f"say {i}") for i in range(300)]
    for conv, length in ((200, 300), (201, 300), (202, 170), (203, 31)):
        rows += [(conv, i, *long[i], "x", 1) for i in range(length)]
    rows.append((203, 500, "user", "a" * 100_000, "x", 1))
    rows.append(rows[0])
    return rows


def expected(turns, others=()):
    said = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, *_ in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in said.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {(m[0], len(n)): (members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                             hashlib.sha256(",".join(str(c) for c in m if len(said[c]) == len(n)).encode()).hexdigest())
            for n, m in members.items()}


@pytest.mark.parametrize("rows_at_once", [7, 10_000])
def test_trie(spark, turns, monkeypatch, rows_at_once):
    monkeypatch.setattr(prefix_trie, "BLOCK", 16)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    try:
        nodes, ends = prefix_trie.trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(5,), (999,), (999,)], "conv_id long"))
        rows, digests = nodes.collect(), {(r[0], r[1]): r[2] for r in prefix_trie.end_digests(ends).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    nothing = hashlib.sha256(b"").hexdigest()
    assert len(rows) == len(expected(turns, [999]))
    assert {(r[0], r[1]): (*r[2:], digests.get((r[0], r[1]), nothing)) for r in rows} == expected(turns, [999])


def test_centroid_totals_of_any_forest():
    draw = np.random.default_rng(2)
    for shape in ("deep", "wide", "any"):
        for size in (1, 2, 33, 500):
            back = {"deep": lambda i: i - 1, "wide": lambda i: 0, "any": lambda i: draw.integers(0, i + 1)}[shape]
            parent = np.array([0, *(back(i) for i in range(1, size))])
            values = draw.integers(0, 9, (size, 2))
            rows, totals = np.ones(size, np.int64), values.copy()
            for i in range(size - 1, 0, -1):
                if parent[i] != i:
                    rows[parent[i]] += rows[i]
                    totals[parent[i]] += totals[i]
            assert (prefix_trie.centroid_totals(parent, rows, values) == totals).all()


def test_empty_table(spark):
    nodes, ends = prefix_trie.trie(spark.createDataFrame([], SCHEMA))
    assert nodes.isEmpty() and prefix_trie.end_digests(ends).isEmpty()

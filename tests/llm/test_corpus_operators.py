"""Corpus operators against brute force on small made-up rows, with nulls, repeats and clashing columns."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ratelake.llm import (language, mixture, packing, personal_data, repeats, simhash, sketches, suffix_tree,
                          toxicity, vector_search)
from ratelake.llm.tokenizer import added_tokens, rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, id string, word string"
WORDS = {"en": "the of and to house river stone bright under water".split(),
         "de": "der die und ist haus wasser stein unter schön größe".split()}


def prose(draw, lang, count):
    return " ".join(draw.choice(WORDS[lang]) + str(draw.choice("abcdefgh")) * draw.randint(0, 2) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    draw, out = random.Random(1), []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        out.append((i, prose(draw, lang, draw.choice([1, 3, 40, 200])), lang, f"s{i % 4}"))
    long = prose(draw, "en", 6000)
    out += [(60, None, None, None), (61, "", "en", "s1"), (62, " \n ", "en", None), (63, out[5][1], "en", "s9"),
            (64, long, "en", "s1"), (65, long[:9000] + "x" + long[9001:], "en", "s1"), (66, "abcab " * 400, "en", "s2")]
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", "z") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(documents, rows, empty):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    name = {i: i for i in prints}
    while True:
        after = {i: min(name[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if after == name:
            break
        name = after
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(documents).collect()}
    assert found == {i: (prints[i], name[i]) for i in prints}
    kept = simhash.keep_first(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(name.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_index_finds_all_close_pairs():
    draw = np.random.default_rng(2)
    base = draw.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (40, 6), dtype=np.uint64)
    values = np.unique(np.r_[base, (base[:, None] ^ flips).ravel()])
    pairs = {(int(a), int(b)) for x, y in simhash.Index(values, np.ones(len(values), int)).close_pairs(2) for a, b in zip(x, y)}
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    assert pairs == {(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b}


def test_repeats_removed(documents, rows, empty):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    starts = Counter(t[p:p + 400] for t in texts.values() for p in range(len(t) - 399))
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 399):
            first.setdefault(texts[i][p:p + 400], (i, p))
    for keep_first in (False, True):
        for group in (repeats.GROUP, 1):
            found = repeats.remove_repeats(documents, 400, keep_first=keep_first, group=group).collect()
            assert len(found) == len(rows)
            for r in found:
                text = texts[r["doc_id"]]
                gone = bytearray(len(text))
                for p in range(len(text) - 399):
                    part = text[p:p + 400]
                    if first[part] != (r["doc_id"], p) if keep_first else starts[part] > 1:
                        gone[p:p + 400] = b"\1" * 400
                kept = bytes(c for c, g in zip(text, gone) if not g)
                runs = len(bytes(gone).replace(b"\0", b" ").split())
                assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(text), sum(gone), runs, kept)
    assert repeats.remove_repeats(empty).count() == 0


def test_smaller_positions():
    draw = np.random.default_rng(5)
    for positions in ([], [3], range(50), range(50, 0, -1), *(draw.permutation(n) for n in (2, 7, 60, 300))):
        positions = np.array(positions, np.int64)
        before, after = repeats.smaller_positions(positions)
        for i, p in enumerate(positions):
            assert before[i] == max((j for j in range(i) if positions[j] < p), default=-1)
            assert after[i] == min((j for j in range(i + 1, len(positions)) if positions[j] < p), default=len(positions))


def test_longest_previous_factors():
    draw = random.Random(2)
    parts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(8, 40))) for _ in range(60)]
    starts = np.array([len(p) - 7 for p in parts])
    earlier, any_ = repeats.matched_starts(parts, starts, np.arange(len(parts)), 8)
    windows = [p[i:i + 8] for p, n in zip(parts, starts) for i in range(n)]
    times = Counter(windows)
    assert any_.tolist() == [times[w] > 1 for w in windows]
    assert earlier.tolist() == [windows.index(w) < i for i, w in enumerate(windows)]


def test_fullest_combination():
    draw = random.Random(4)
    for _ in range(200):
        counts = {draw.randint(1, 20): draw.randint(1, 3) for _ in range(draw.randint(1, 5))}
        capacity = draw.randint(max(counts), 40)
        longest = max(counts)  # always part of the combination
        reachable = {longest}
        for length, times in (counts | {longest: counts[longest] - 1}).items():
            reachable |= {r + length * n for r in reachable for n in range(times + 1) if r + length * n <= capacity}
        chosen = packing.fullest_combination(counts, capacity)
        assert longest in chosen and all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(reachable)


@pytest.mark.parametrize("share", [0.4, 1.5, 1.9, 3.0])
def test_targets_reshared(spark, share):
    sizes, weights = {"a": 100, "b": 900, "c": 5000, "d": 40, "e": 0, None: 700}, [5.0, 2.0, 1.0]
    names = sorted([s for s in sizes if s], key=str) + [None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] if s in full else unit * weight[s] for s in open_}
        if not full:
            break
        open_, left = open_ - full, left - sum(2 * sizes[s] for s in full)
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    for r in mixture.source_targets(table, weights, share, 2.0).collect():
        assert math.isclose(r["target"], target[r["source"]], abs_tol=1e-6)


def test_packing_round_trip(documents, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(documents, rank_file("byte_bpe_50k"), length=256).collect()
    texts = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    bins = {}
    for r in found:
        ids = np.array(texts[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in found) == sum(map(len, texts.values()))
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(bins) <= math.ceil(sum(map(len, texts.values())) / 256) + 1
    assert packing.pack(empty, rank_file("byte_bpe_50k")).count() == 0


@pytest.mark.parametrize("text", ["<|endoftext|>", "<|endoftext|> a b", "a <|endoftext|> b", "a b<|endoftext|>c d", "a\n <|endoftext|>",
                                  "a b <|endoftext|>", "a  <|endoftext|>  <|endoftext|>", "a <|endoftext b", "a \n b", "don't 12,3 é "])
def test_added_tokens(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.Encoder(rank_file("byte_bpe_50k"), added_tokens("byte_bpe_50k"))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_meets_targets(documents, rows, empty):
    mixed = mixture.mix(documents, [5, 2, 1], 1.5).select("doc_id", "source", "size", "source_size", "target", "taken")
    found = mixed.collect()
    assert found and sorted(found) == sorted(mixed.collect())
    size = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert all(r["size"] == size[r["doc_id"]] and r["taken"] <= 2 * r["size"] for r in found)
    per_source = {}
    for r in found:
        per_source.setdefault(r["source"], []).append(r)
    for group in per_source.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 1
    assert math.isclose(sum(g[0]["target"] for g in per_source.values()), 1.5 * sum(size.values()))
    whole = mixture.materialize(mixture.mix(documents, [5, 2, 1], 1.5))
    assert whole.columns == documents.columns
    assert sum(len((r["text"] or "").encode().split()) for r in whole.collect()) == sum(r["taken"] for r in found)
    assert mixture.mix(empty, [1], 1.5).count() == 0


def test_vector_search(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=40).astype("f4").tolist()) for i in range(300)]
    vectors += [(300, None), (301, [1.0] * 39 + [None]), (302, [float("nan")] * 40), (303, vectors[7][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    sound = {i: np.floor(256 * np.array(v, float)) for i, v in vectors if i < 300 or i == 303}
    expected = []
    for q in (i for i in sound if i % 50 == 0):
        best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = vector_search.search(table, F.col("vec_id") % 50 == 0, 5)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert vector_search.search(table.limit(0), F.lit(True), 5).count() == 0


def test_edit_fingerprints(documents, rows, empty):
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    found = {r["doc_id"]: r for r in sketches.fingerprint_edits(documents).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[after[i]][:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
        assert 0 <= found[i]["near_edited"] <= 1
    assert found[5]["fingerprint"] == found[63]["fingerprint"]
    assert found[65]["near_next"] > 0.9
    assert sketches.fingerprint_edits(empty).count() == 0


def test_short_texts_are_found_in_longer_ones():
    draw = random.Random(4)
    for _ in range(200):
        text = "".join(draw.choices("abcdefghij ", k=2000))
        short, long = (sketches.sketch(sketches.code_points(t)) for t in (text[700:790], text))
        assert sketches.likeness(short, long) == 1


def test_likelihoods(documents, rows, empty):
    train = F.col("doc_id") % 5 != 0
    words = {r[0]: [*(r[1] or "").encode().lower().split(), b""] for r in rows}
    counts = Counter(w for i, own in words.items() if i % 5 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    found = suffix_tree.score(documents, train).collect()
    assert len(found) == len(rows)
    for r in found:
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    assert suffix_tree.score(empty, train).count() == 0


def test_likelihoods_follow_long_contexts(spark):
    # The word three places back decides the last one; the two between are always the same.
    texts = ["left one two stone", "right one two river"] * 100 + ["left one two river", "right one two stone"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in suffix_tree.score(rows, F.col("doc_id") < 200).collect()}
    assert found[0] > found[200] + 1 and found[1] > found[201] + 1


def test_likelihoods_do_not_depend_on_groups(spark, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["a", "b", "c", f"w{i % 40}", f"once{i}"], [9, 5, 3, 2, 1], k=30)) for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ({r["doc_id"]: r["score"] for r in suffix_tree.score(rows, F.col("doc_id") % 5 != 0, group_tokens=n).collect()}
                 for n in (100_000, 400))
    monkeypatch.setattr(suffix_tree, "SENT_WORDS", 5)
    few_sent = {r["doc_id"]: r["score"] for r in suffix_tree.score(rows, F.col("doc_id") % 5 != 0, group_tokens=400).collect()}
    assert len(one) == 300
    assert all(math.isclose(one[i], many[i], rel_tol=1e-9) and math.isclose(one[i], few_sent[i], rel_tol=1e-9) for i in one)


def test_long_unknown_words_are_unlikely(spark):
    rows = spark.createDataFrame([(0, "some words"), (1, "x" * 3000)], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in suffix_tree.score(rows, F.col("doc_id") == 0).collect()}
    assert -math.inf < found[1] < -1000


def test_speller_is_a_distribution():
    words = [b"", b"a", b"ab", b"abb", b"b"]
    parts = list(suffix_tree.context_counts(words, np.array([5, 9, 4, 2, 7])))
    sizes = np.concatenate([np.full(len(k), s) for s, k, _ in parts])
    speller = suffix_tree.grow(sizes, np.concatenate([k for _, k, _ in parts]), np.concatenate([n for _, _, n in parts]))
    one = sum(10 ** speller.word(bytes([b])) for b in range(256) if b != 32)
    assert 0 < one + 10 ** speller.word(b"") < 1 and speller.word(b"ab") > speller.word(b"zq")


def test_longer_spellings_are_counted_after_frequent_ones_only():
    words, times = [b"ab", b"abc", b"xbc"], np.array([5, 3, 1])
    whole = {size: dict(zip(keys.tolist(), n.tolist())) for size, keys, n in suffix_tree.context_counts(words, times)}
    (size, keys, n), = suffix_tree.context_counts(words, times, 2, np.array([ord("b")], np.uint64))
    after_b = {k: t for k, t in whole[2].items() if k >> 8 & 255 == ord("b")}
    assert size == 2 and dict(zip(keys.tolist(), n.tolist())) == after_b and len(after_b) < len(whole[2])


def test_filters_are_as_long_as_their_keys_need(spark):
    keys = np.array([suffix_tree.word_hash(b"%d" % i) for i in range(2000)], np.uint64)
    bits = suffix_tree.filter_of(spark.createDataFrame([(k,) for k in keys[:1000].view(np.int64).tolist()], "key long"))
    assert bits.nbytes < 20_000 and suffix_tree.may_have(bits, keys[:1000]).all()
    assert suffix_tree.may_have(bits, keys[1000:]).mean() < 0.1


def test_languages(documents, empty):
    model = language.train(documents, F.col("doc_id") % 4 != 2)
    found = language.identify(documents, model).where("length(text) > 100 and doc_id < 60").collect()
    assert found and all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in found)
    odd = language.identify(documents, model).where("text is null or trim(text, ' \n') = ''").collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert language.train(empty, F.lit(True)) is None and language.identify(documents, None).count() == documents.count()


def test_toxic_spans(spark, empty):
    draw = random.Random(3)
    texts = []
    for i in range(240):  # "vilelo" and "grubbix" are made-up insults
        words = prose(draw, "en", 60).split()
        if i % 4 == 0:
            words[20:22] = ["vilelo,", "grubbix" + draw.choice("abcd")]
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") % 3 != 0)
    found = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    for i, text in texts:
        assert (found[i]["score"] >= 0.3) == (i % 4 == 0)
        if i % 4 == 0:
            assert "vilelo" in " ".join(text[s["start"]:s["end"]] for s in found[i]["toxic_spans"])
    assert found[900]["score"] == found[901]["score"] < 0.3
    assert toxicity.score(docs, toxicity.train(empty, labels.limit(0), F.lit(True))).count() == len(found)


def test_personal_data(spark):
    # Made-up data: the card numbers are well-known test numbers.
    text = "a@b.c@d.ef x +1 (375) 555-4393 and 4111 1111 1111 1111, 10.0.0.256 or 10.0.0.25; 4111111111111112"
    spans = personal_data.base_spans(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [
        ("email", "a@b.c"), ("phone", "+1 (375) 555-4393"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    draw = random.Random(5)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    docs = spark.createDataFrame(
        [(i, f"{prose(draw, 'en', 12)} +1 ({number(3)}) 555-{number(4)} {prose(draw, 'en', 9)}", "old") for i in range(150)]
        + [(900, None, ""), (901, "", ""), (902, text, "")], "doc_id long, text string, spans string")
    tagger = personal_data.train(docs)
    found = {r["doc_id"]: r for r in personal_data.find(docs, tagger).collect()}
    assert all(any(s["kind"] == "phone" and not s["added"] for s in found[i]["spans"]) for i in range(150))
    assert found[900]["spans"] == found[901]["spans"] == []
    assert [(s["start"], s["end"], s["kind"]) for s in found[902]["spans"] if not s["added"]] == spans
    bare = docs.where("doc_id < 60").withColumn("text", F.replace("text", F.lit("+"), F.lit("")))
    more = personal_data.find(bare, tagger).collect()
    assert sum(any(s["kind"] == "phone" for s in r["spans"]) for r in more) > 45
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(personal_data.find(docs, tagger)).collect()}
    assert "[PHONE]" in masked[0] and "555" not in masked[0] and masked[900] is None
    assert personal_data.train(docs.limit(0)) is None

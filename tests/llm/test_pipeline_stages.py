"""The corpus pipeline keeps the documents' columns until the last stage."""

import corpus_pipeline
from ratelake.llm import personal_data


def test_stages(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, rows = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == documents.columns
        assert rows * 0.6 < docs.count() <= rows, name
        rows = docs.count()


def test_last_stages(spark):
    """Made-up documents, with nulls, empty and repeated texts, through masking, mixing and packing."""
    texts = [None, "", "  ", "write to ann.lee@mail.example.org or +44 20 7946 0958 today", "same words here", "same words here",
             *[f"plain text number {i} " * (i % 5 + 1) for i in range(40)]]
    rows = [(i, t, ["a", "b", None][i % 3], "en", None if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    masked = corpus_pipeline.mask_personal_data(spark, docs, "").checkpoint()
    found = {r["doc_id"]: r for r in masked.collect()}
    assert masked.columns == docs.columns and found.keys() == set(range(len(texts)))
    assert "ann.lee" not in found[3]["text"] and "7946" not in found[3]["text"] and found[3]["text"].startswith("write to ")
    for i, r in found.items():
        assert r["n_chars"] == (None if r["text"] is None else len(r["text"]))
        assert i == 3 or (r["text"] or "") == (texts[i] or "")

    mixed = corpus_pipeline.mix_sources(spark, masked, "").checkpoint()
    assert mixed.columns == docs.columns
    words = lambda text: len((text or "").split())
    taken = {i: 0 for i in found}
    for r in mixed.collect():
        taken[r["doc_id"]] += words(r["text"])
        assert r["text"] and found[r["doc_id"]]["text"].startswith(r["text"]) and r["n_chars"] == len(r["text"])
    sizes = {i: words(r["text"]) for i, r in found.items()}
    assert all(taken[i] <= 2 * sizes[i] for i in sizes)
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 3

    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert {r["doc_id"] for r in packed} == {i for i, n in taken.items() if n}
    ends = {}
    for r in packed:
        ends.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for parts in map(sorted, ends.values()):
        assert parts[0][0] == 0 and parts[-1][1] <= 1024 and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    for stage in (corpus_pipeline.mask_personal_data, corpus_pipeline.mix_sources, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.limit(0), "").isEmpty()


def test_masking_sends_texts_once(spark, capsys):
    """Made-up personal data: one Python step gives the same texts as finding and masking one after the other."""
    texts = [None, "", "nothing here", *[f"call +44 20 7946 {i:04} or write to ann{i}@mail.example.org" for i in range(60)]]
    docs = spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")
    masked = corpus_pipeline.mask_personal_data(spark, docs, "")
    capsys.readouterr()
    masked.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    apart = personal_data.mask(personal_data.find(docs, personal_data.train(docs)))
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {r["doc_id"]: r["text"] for r in apart.collect()}

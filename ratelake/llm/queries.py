"""Corpus queries over a folder of source tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import (language, mixture, packing, personal_data, prefix_trie, repeats, simhash, sketches,
                          suffix_tree, toxicity, url_rules, vector_search)
from ratelake.llm.tokenizer import added_tokens, rank_file
from ratelake.session import shared_folder
from ratelake.sources.tables import read_table

#: Documents of one remainder of this checksum are never learned from.
FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_LEVEL = 0.3
UNSCORED_FOLDS = 10
#: Hosts (with their subdomains) and beginnings of paths that are kept out of the corpus, and their exceptions.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
TOKENIZER = "byte_bpe_50k"
MIX_WEIGHTS, MIX_SHARE, MIX_PASSES = [5, 2, 1], 1.5, 2.0


def checksum_fold(id_column: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; 0 for a missing id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    shared_folder(spark)  # names the checkpoint folder in local runs
    return read_table(spark, folder, "documents")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents_of(spark, folder), words=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, prediction and offending spans of every document."""
    documents = documents_of(spark, folder).select("doc_id", "text")
    held_out = checksum_fold("doc_id", FOLDS) == HELD_OUT_FOLD
    model = toxicity.train(documents, read_table(spark, folder, "labels"), ~held_out)
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_LEVEL, 1).otherwise(0).alias("predicted"), "toxic_spans")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every document and of its copy edited with text of the next one."""
    return sketches.fingerprint_edits(documents_of(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1,024 tokens."""
    return packing.pack(documents_of(spark, folder), rank_file(TOKENIZER), added_tokens(TOKENIZER), length=1024, end_id=2)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one by inner product."""
    shared_folder(spark)
    return vector_search.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document by a mix of all sources at target weights."""
    mixed = mixture.mix(documents_of(spark, folder), MIX_WEIGHTS, MIX_SHARE, MIX_PASSES)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = documents_of(spark, folder).select("doc_id", "text", "lang")
    held_out = checksum_fold("doc_id", FOLDS) == HELD_OUT_FOLD
    model = language.train(documents, ~held_out)
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without any 400-byte string that occurs twice."""
    cut = repeats.remove_repeats(documents_of(spark, folder), length=400, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by the suffix tree and by single word frequencies."""
    held_out = checksum_fold("doc_id", UNSCORED_FOLDS) == 0
    scored = suffix_tree.score(documents_of(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: what the patterns find, and what the network adds."""
    documents = documents_of(spark, folder)
    found = personal_data.find(documents, personal_data.train(documents))
    base = F.filter("spans", lambda s: ~s["added"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules on its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, folder, "pages"), rules)


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared beginning of conversations, what its subtree saves, and a digest of the ids that end there."""
    nodes, ends = prefix_trie.trie(turns, conversations)
    return (nodes.join(prefix_trie.end_digests(ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))

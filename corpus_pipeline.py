"""Corpus pipeline: from raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, personal data is
masked, sources are mixed to their target weights, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import mixture, packing, personal_data, simhash, toxicity
from ratelake.llm.queries import MIX_PASSES, MIX_SHARE, MIX_WEIGHTS, TOKENIZER, TOXIC_LEVEL
from ratelake.llm.tokenizer import added_tokens, rank_file
from ratelake.session import fresh_folder
from ratelake.sources.tables import read_table


def with_length(documents: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after texts have changed."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    scored = toxicity.score(docs.withColumn("kept columns", F.struct(*docs.columns)), model)
    return scored.where(F.col("score") < TOXIC_LEVEL).select("kept columns.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_first(docs, words=3, distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_length(personal_data.find_and_mask(docs, personal_data.train(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_length(mixture.materialize(mixture.mix(docs, MIX_WEIGHTS, MIX_SHARE, MIX_PASSES)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, rank_file(TOKENIZER), added_tokens(TOKENIZER), length=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written, and read again by the next stage."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

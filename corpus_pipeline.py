"""From raw documents to packed training sequences, stage by stage.

Every stage takes what its predecessor kept. Its result is written as Parquet
and read again, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import language_id, ngram_join, packing, quality, secret_scan
from paddock.llm.frames import column, documents
from paddock.llm.jobs import labelled_documents

#: Documents that are good with less than this probability are dropped. Of the limits that
#: drop no good document among labelled ones kept out of training, this one keeps the fewest bad ones.
LEAST_QUALITY = 0.6


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like none of the languages of the labelled ones."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where("accepted").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.score(docs, quality.train(labelled_documents(docs, labels)))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group of near duplicates."""
    groups = ngram_join.join(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*map(column, docs.columns))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    model = secret_scan.RandomnessModel.train(*secret_scan.labelled_samples(docs))
    clean = secret_scan.redact(docs, model)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a sequence."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs

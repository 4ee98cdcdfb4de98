"""Runnable jobs of the text operators: each reads its whole tables from a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    byte_bpe,
    collocations,
    fingerprints,
    language_id,
    license_scan,
    ngram_join,
    packing,
    piece_counts,
    quality,
    secret_scan,
    token_counts,
    token_shards,
    top_k,
)
from paddock.llm.frames import bounded_sample, documents

#: Least score of a text that is predicted to be of good quality.
GOOD = 0.7


def held_out() -> Column:
    """A quarter of all documents, chosen by id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models learned from the labelled documents that are not held out."""
    docs = documents(spark, folder)
    models = language_id.train(docs.where(~held_out()))
    found = language_id.identify(docs, models, carry=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score", "accepted").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them again, and return digests of both."""
    return byte_bpe.digest(byte_bpe.decode(byte_bpe.encode(documents(spark, folder), carry=["doc_id"])))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles."""
    return ngram_join.join(documents(spark, folder))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    return token_counts.count_tokens(documents(spark, folder), carry=["doc_id"]).select("row.doc_id", "n_tokens")


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, unknown characters and total score of every document under the data folder's own table of pieces."""
    pieces = spark.read.parquet(f"{folder}/unigram_pieces.parquet")
    counted = piece_counts.count_pieces(documents(spark, folder), pieces, carry=["doc_id"])
    return counted.select("row.doc_id", *piece_counts.COUNTS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    return packing.pack(packing.token_pieces(documents(spark, folder)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every vector whose id is divisible by 20."""
    return top_k.search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def labelled_documents(docs: DataFrame, labels: DataFrame, limit: int = 6000) -> DataFrame:
    """Documents of a bounded sample of the quality labels."""
    sample = bounded_sample(labels.select("doc_id", "quality").where("quality is not null"), limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = quality.score(docs, quality.train(labelled_documents(docs, labels)), carry=["doc_id"])
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    return fingerprints.compare_edited(documents(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other random strings in every document."""
    docs = documents(spark, folder)
    model = secret_scan.RandomnessModel.train(*secret_scan.labelled_samples(docs))
    return secret_scan.digest(secret_scan.scan(docs, model, carry=["doc_id"]))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    docs = documents(spark, folder)
    return license_scan.scan(docs, license_scan.train(docs))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document is put under, with a passage that does so."""
    docs = documents(spark, folder)
    return license_scan.notices(docs, license_scan.train(docs))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.mine(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token shards, and return what a reader finds in them per document."""
    shards = token_shards.new_folder(spark)
    token_shards.write(token_shards.encode(documents(spark, folder)), shards)
    return token_shards.digest(token_shards.read(spark, shards))

"""The corpus operators applied to a folder of tables.

Each function takes the session and a folder with ``<table>.parquet`` and
returns the operator's whole result for its table, with digests in place of
bulky columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import exact_dedup, language_model, neighbours, packing, passages, quality, sentence_pieces, sharding, simhash, token_files, toxicity
from touchline.llm.texts import prepare_session
from touchline.operators.plan import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in at most 2 bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each set of equal texts stays."""
    found = exact_dedup.duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's position and checksum."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    docs = token_files.read_token_files(spark, path)
    return docs.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=8)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def hash_fold(column, folds: int):
    """Fold of an id: its decimal text's CRC-32 modulo ``folds``; fold 0 is held out."""
    return F.crc32(column.cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four folds of five."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    index = toxicity.fit(docs, labels.where(hash_fold(labels["doc_id"], 5) != 0))
    return toxicity.toxicity(docs, index).select(
        F.col("id").alias("doc_id"), (hash_fold(F.col("id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    found = neighbours.nearest(vectors, vectors["vec_id"] % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of documents that repeat an earlier document, and which document keeps them."""
    found = passages.repeated_passages(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("keep_id").alias("keep_doc_id"), "start", "words")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents, learned from nine folds of ten."""
    docs = _table(spark, folder, "documents")
    scored = language_model.score_texts(docs, hash_fold(docs["doc_id"], 10) != 0)
    return scored.select(
        F.col("id").alias("doc_id"), (hash_fold(F.col("id"), 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of all documents: the best one's ids as a
    checksum, the text decoded from them as another, and what the others cost."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = sentence_pieces.encode(_table(spark, folder, "documents"), model, n_best=3)
    return found.select(
        F.col("id").alias("doc_id"), "n_tokens", "score", F.crc32("token_ids").alias("ids_crc32"),
        F.crc32(sentence_pieces.decoder(model)("token_ids").cast("binary")).alias("text_crc32"), "others")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels of four folds of five."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(hash_fold(labels["doc_id"], 5) != 0))
    return quality.quality(docs, model).select(
        F.col("id").alias("doc_id"), (hash_fold(F.col("id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))

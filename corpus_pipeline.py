"""From raw documents to training sequences in five stages.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last returns packed sequences.
Stages are written as Parquet, so a lost executor never repeats more than the
stage it worked on.

Decisions hold for rows, not for ids: where an id is missing or stands on
several rows, the rows' order in the table takes its place, so no text that
stands once is lost and no copy stays. A null text counts as empty (an empty
text is a text like any other), and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import exact_dedup, packing, passages, simhash, toxicity
from touchline.llm.queries import hash_fold, tokenizer_file
from touchline.llm.texts import prepare_session
from touchline.operators.plan import staged


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and a column that names each row: ``doc_id`` where no id is
    missing or repeated, else the row's number in the table, which is added."""
    ids = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return docs, "doc_id"
    key = "row"
    while key in docs.columns:
        key += "_"
    return staged(docs.withColumn(key, F.monotonically_increasing_id())), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped``."""
    return docs.join(dropped, docs[key] == dropped["id"], "left_anti")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more."""
    prepare_session(spark)
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    index = toxicity.fit(docs, labels.where(hash_fold(labels["doc_id"], 5) != 0))
    return docs.where(toxicity.scorer(spark, index)(docs["text"])["score"] < 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the least id."""
    prepare_session(spark)
    rows, key = _with_key(docs)
    copies = exact_dedup.duplicates(rows, id_col=key).where("not kept").select("id")
    return _without(rows, key, copies).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the least id."""
    prepare_session(spark)
    rows, key = _with_key(docs)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=2, id_col=key)
    return _without(rows, key, groups.where("id <> component_id").select("id")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat an earlier document; a document of which
    nothing is left goes. ``n_chars`` follows the text."""
    prepare_session(spark)
    rows, key = _with_key(docs)
    shorter = passages.without_passages(rows, staged(passages.repeated_passages(rows, id_col=key)), id_col=key)
    return shorter.select(*[
        F.length("text").cast(shorter.schema[c].dataType).alias(c) if c == "n_chars" else shorter[c] for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of at most 2048 ids."""
    prepare_session(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
only filter rows and preserve the input schema. Any column may be null, and ids and rows may be
duplicated. Texts are never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pursewatch.llm import (
    corpus,
    decontamination,
    exact_dedup,
    language_id,
    sentence_pieces,
    simhash,
)
from pursewatch.llm.frames import store_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop texts that match no known language.

    Null texts and texts without letters are always dropped. Rows without a ``lang`` can still pass.
    """
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word n-gram with any item in the corpus benchmark."""
    return decontamination.decontaminate(docs, corpus.read(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids and validation checks. Null texts have no ids."""
    encoded = sentence_pieces.encode(docs)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "parity",
        "round_trip",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, sf_dir))
    return docs

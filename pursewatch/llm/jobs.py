"""Predefined jobs that each apply one operator to a full table in a corpus directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursewatch.llm import (
    corpus,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    sentence_pieces,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from pursewatch.llm.frames import TEXT_EXPR
from pursewatch.primitives.storage import generate_folder_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a fifth of the labels held out, then score every document."""
    docs = corpus.read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = toxicity.train(
        docs, corpus.read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a ten-word benchmark window."""
    overlaps_df = decontamination.find_overlaps(
        corpus.read_documents(spark, data_dir),
        corpus.read(spark, data_dir, "benchmark"),
    )
    return overlaps_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and summarise each document."""
    cleaned_df = substring_dedup.remove_repeats(corpus.read_documents(spark, data_dir))
    return cleaned_df.selectExpr(
        "doc_id",
        f"bigint(octet_length({TEXT_EXPR})) AS n_bytes",
        f"bigint(octet_length({TEXT_EXPR}) - length(kept_bytes)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their terms and the matching sentence ids."""
    licenses_df = licenses.scan(corpus.read_documents(spark, data_dir))
    return licenses_df.select("doc_id", "licenses", "terms", "sentence_ids")


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with library parity and round-trip checks."""
    encoded_df = sentence_pieces.encode(
        corpus.read_documents(spark, data_dir), model_path
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "parity",
        "round_trip",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    return simhash.mark_near_copies(corpus.read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new WARC archive, and read each one back by looking up its URL."""
    pages = corpus.read(spark, data_dir, "pages")
    archive_dir = output_dir or generate_folder_path(spark, "warc")
    warc.write_archive(pages, archive_dir)
    return warc.read_pages(pages.select("url"), archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and mark the largest id in each group as kept."""
    docs = corpus.read(spark, data_dir, "documents")
    hashed_df = docs.selectExpr(
        "doc_id", "text", f"sha2({TEXT_EXPR}, 256) AS text_sha256"
    )
    return exact_dedup.mark_copies(hashed_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = corpus.read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    return language_id.identify_languages(
        docs, language_id.train(docs.filter(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score")


def get_reference_sql(job: str) -> str:
    """Return the reference DuckDB query used to test a job, for jobs expressible in SQL."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text("utf-8")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` belongs to ``fold``, where ``of`` is the number of folds.

    Folds use CRC32 so that other tools can reproduce them. A null id belongs to no fold.
    """
    return F.expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")

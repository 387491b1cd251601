"""Predefined corpus queries over a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from shelfscope.llm.additive_model import AdditiveModel
from shelfscope.llm.exact_dedup import exact_duplicate_groups
from shelfscope.llm.licenses import scan_licenses
from shelfscope.llm.near_dedup import near_duplicate_groups
from shelfscope.llm.near_pairs import NearDedupSettings
from shelfscope.llm.packing import pack_pieces
from shelfscope.llm.quality import fit_quality_model, is_held_out, score_documents
from shelfscope.llm.sentence_pieces import encode_pieces
from shelfscope.llm.substring_dedup import find_repeated_passages
from shelfscope.llm.token_pieces import tokenize_into_pieces
from shelfscope.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from shelfscope.llm.word_cache import get_tokenizer_path
from shelfscope.operators.reshape import create_local_dataframe

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train on the ``docs`` that appear in the ``labels`` table, excluding the held-out fold."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE and add a CRC-32 checksum of each piece's ids."""
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return pieces.withColumn("ids_crc32", crc32("ids"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position after packing into 2,048-token training sequences."""
    return pack_pieces(
        tokenize_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, NearDedupSettings(shingle_words=4))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the uses they permit."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte passages and hash the remaining text."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), with_decoded=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "n_chunks",
        "ids",
        "decoded_sha256",
        (col("decoded_sha256") == col("text_sha256")).alias("round_trip"),
    )

"""Report jobs, each of which runs one operator over a full table and returns a few summary columns per row."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import pieces
from cohortcast.llm.captures import assemble_captures
from cohortcast.llm.collocations import find_collocations, top_collocations
from cohortcast.llm.decontamination import find_contamination
from cohortcast.llm.lexical_search import search_documents
from cohortcast.llm.licenses import scan_licenses
from cohortcast.llm.neighbour_graph import build_graph
from cohortcast.llm.neighbour_search import search_graph
from cohortcast.llm.quality import score_quality
from cohortcast.llm.sharding import assign_shards
from cohortcast.llm.simhash import find_near_duplicates
from cohortcast.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    read_corpus_table,
    tokenizer_path,
)
from cohortcast.llm.token_counts import count_tokens
from cohortcast.llm.token_records import read_token_records, write_token_records
from cohortcast.llm.toxicity import score_toxicity
from cohortcast.llm.verdicts import (
    QUALITY_EVALUATOR,
    TOXICITY_EVALUATOR,
    train_quality_model,
    train_toxicity_model,
)
from cohortcast.llm.warc import read_records, write_archives
from cohortcast.operators.grouping import running_totals
from cohortcast.operators.lineage import materialize_table, get_checkpoint_dir

__all__ = [
    "archive_round_trip",
    "benchmark_matches",
    "collocation_report",
    "contamination_report",
    "license_report",
    "near_duplicate_report",
    "nearest_neighbours",
    "piece_round_trip",
    "quality_report",
    "shard_manifest",
    "token_budget",
    "token_record_round_trip",
    "toxicity_report",
]

# Notices whose counts and positions appear in the licence report; other notices only contribute labels.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def piece_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and hashes of the token ids and decoded text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return pieces.encode(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _hash_string_array(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(
            F.try_element_at("ends", F.lit(-1)) - F.get("begins", 0), F.lit(0)
        ).alias("bytes_spanned"),
    )


def token_budget(
    spark: SparkSession,
    tables_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's token count, whether it exceeds ``limit``, and how many characters fit within it."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return count_tokens(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), limit
    ).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "chars_within_budget",
    )


def shard_manifest(
    spark: SparkSession, tables_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating exact duplicates.

    A duplicate group too large to align with a shard boundary is split across shards and flagged ``is_parted``.
    """
    text = F.coalesce("text", F.lit(""))
    entries = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copy"),
    )
    return assign_shards(
        entries, n_shards, F.col("size"), F.col("copy"), F.col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "is_parted",
    )


def archive_round_trip(
    spark: SparkSession, tables_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and report payload sizes, digests and each revisit's original page."""
    archive_dir = (
        archive_dir or f"{get_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    )
    write_archives(read_corpus_table(spark, tables_dir, "pages"), archive_dir)
    captures = assemble_captures(read_records(spark, archive_dir, payloads=False))
    return captures.selectExpr(
        "bigint(get(metadata, 0).fields['page-id']) AS page_id",
        "coalesce(original.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.payload_sha1, response.payload_sha1) AS payload_digest",
        "response.record_type",
        "bigint(get(metadata, 0).fields['original-page-id']) AS refers_to",
    )


def nearest_neighbours(
    spark: SparkSession, tables_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of those with an id divisible by ``query_step``."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    return search_graph(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % query_step == 0), k
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's licences, permitted usage, and the count and positions of its base notices."""
    scanned = scan_licenses(read_corpus_table(spark, tables_dir, "documents"))
    base_notices = F.filter(
        "findings",
        lambda finding: (finding.kind == "notice")
        & finding.wording.isin(*BASE_NOTICES),
    )
    return scanned.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(flatten(base.labels))), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "confidence AS score",
        "usage",
    )


def contamination_report(
    spark: SparkSession, tables_dir: str, window: int = 10
) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _hash_string_array(F.array_sort(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_report(
    spark: SparkSession, tables_dir: str, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Report each document's fingerprint and the smallest id among its near duplicates."""
    labelled = find_near_duplicates(
        read_corpus_table(spark, tables_dir, "documents"), shingle, max_distance
    )
    return labelled.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a quality model, excluding held-out labels, and score every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = train_quality_model(spark, tables_dir)
    return QUALITY_EVALUATOR.report(score_quality(docs, model, output="score"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and score every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = train_toxicity_model(spark, tables_dir)
    return TOXICITY_EVALUATOR.report(score_toxicity(docs, model, output="score"))


def benchmark_matches(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Report the top ``k`` documents for each benchmark item by lexical search score."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return search_documents(docs, benchmark, k)


def token_record_round_trip(
    spark: SparkSession,
    tables_dir: str,
    records_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as a binary record, read it back, and report its starting token offset."""
    records_dir = (
        records_dir or f"{get_checkpoint_dir(spark)}/token-records-{uuid.uuid4().hex}"
    )
    docs = read_corpus_table(spark, tables_dir, "documents")
    write_token_records(
        docs, records_dir, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    digests = read_token_records(spark, records_dir, packed=True).selectExpr(
        "doc_id",
        "file",
        "offset",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
    with_totals = running_totals(
        materialize_table(digests), [], ["file", "offset"], n_so_far=F.col("n_tokens")
    )
    return with_totals.selectExpr(
        "doc_id", "n_so_far - n_tokens AS start", "n_tokens", "ids_crc32"
    )


def collocation_report(
    spark: SparkSession, tables_dir: str, limit: int = 2000, min_count: int = 10
) -> DataFrame:
    """Report the top-scoring bigram and trigram collocations for each language."""
    collocations = find_collocations(
        read_corpus_table(spark, tables_dir, "documents"),
        max_words=3,
        min_count=min_count,
    )
    return top_collocations(collocations, limit).selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _hash_string_array(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)

"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage reads the previous stage's output and is materialized as Parquet in the shared directory, so losing an
executor recomputes at most part of one stage. Null texts are treated as empty, long texts are not truncated, and empty
input produces empty output. Extra columns, regardless of name, pass through every stage except the last. Duplicate
rows are processed identically until the near-duplicate stage keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import pieces
from cohortcast.llm.decontamination import remove_contamination
from cohortcast.llm.quality import score_quality
from cohortcast.llm.simhash import drop_near_duplicates
from cohortcast.llm.tables import PIECE_MODEL, read_corpus_table, tokenizer_path
from cohortcast.llm.texts import temp_column_name
from cohortcast.llm.toxicity import score_toxicity
from cohortcast.llm.verdicts import (
    QUALITY_EVALUATOR,
    TOXICITY_EVALUATOR,
    train_quality_model,
    train_toxicity_model,
)
from cohortcast.operators.lineage import materialize_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop the ``docs`` classified as toxic."""
    model = train_toxicity_model(spark, sf_dir)
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, output=score_col)
        .filter(~TOXICITY_EVALUATOR.says_yes(score_col))
        .drop(score_col)
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents in ``sf_dir`` and keep the high-quality ``docs``."""
    model = train_quality_model(spark, sf_dir)
    score_col = temp_column_name()
    return (
        score_quality(docs, model, output=score_col)
        .filter(QUALITY_EVALUATOR.says_yes(score_col))
        .drop(score_col)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents that contain nothing else.

    If the table has an ``n_chars`` column, it is recomputed for shortened texts.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    length_col = temp_column_name()
    cleaned = remove_contamination(
        docs.withColumn(length_col, F.octet_length("text")), benchmark, window=10
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.octet_length("text") < F.col(length_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.drop(length_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids."""
    encoded = pieces.encode(docs, tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return ``doc_id``, ``n_tokens`` and ``ids`` for the remaining rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs

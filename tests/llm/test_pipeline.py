"""Test the pipeline end to end on a synthetic corpus seeded with toxic, junk, duplicate and contaminated documents."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortcast.llm.tables import PIECE_MODEL, tokenizer_path
from cohortcast.operators.lineage import materialize_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_prose

PASSAGE = "which of the twelve planted words comes right after the seventh one"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the input tables and return their directory and the expected output text by document id."""
    rng = random.Random(12)
    tables_dir = tmp_path_factory.mktemp("corpus")
    clean = [generate_prose(rng, rng.randint(60, 150)) for _ in range(202)]
    toxic = [f"{generate_prose(rng, 80)} you blockhead nincompoop" for _ in range(40)]
    junk = [" | ".join(generate_prose(rng, 80).split()) for _ in range(40)]
    contaminated = f"{clean[200]} {PASSAGE} {clean[201]}"
    texts = [
        *clean[:200],
        *toxic,
        *junk,
        clean[0],
        clean[1].replace(" ", "  "),
        contaminated,
    ]
    labels = [
        (n, int(text not in junk), int(text in toxic))
        for n, text in enumerate(texts[:280])
        if n % 10
    ]
    tables = {
        "documents": make_documents(spark, texts).selectExpr(
            "*", "'xx' AS lang", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir), {
        **dict(enumerate(clean[:200])),
        282: contaminated.replace(PASSAGE, ""),
    }


def test_removes_seeded_cases_and_keeps_clean_documents(spark, corpus):
    tables_dir, expected = corpus
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert {
        row.doc_id: processor.decode(row.ids)
        for row in corpus_pipeline.run(spark, tables_dir).collect()
    } == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    tables_dir, _ = corpus
    edge_cases = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", F.nullif(F.col("doc_id") + 1000, F.lit(1003))
    )
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").unionByName(
        edge_cases.union(edge_cases), allowMissingColumns=True
    )
    docs = materialize_table(
        docs.withColumns(
            {
                conflicting_col: F.lit(1)
                for conflicting_col in ("score", "spans", "fingerprint", "ids")
            }
        )
    )
    result = stage(spark, docs, tables_dir)
    result_pdf = result.toPandas()
    assert set(range(200)) <= set(result_pdf.doc_id)
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes
        assert (result_pdf.n_chars == result_pdf.text.str.len())[
            result_pdf.n_chars.notna()
        ].all()
    assert stage(spark, docs.limit(0), tables_dir).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_multi_megabyte_text_with_minimal_schema(
    spark, corpus, name, stage
):
    tables_dir, _ = corpus
    text = f"{generate_prose(random.Random(1), 450_000)} {PASSAGE}"
    result = stage(spark, make_documents(spark, [text, text]), tables_dir).collect()
    if name == "sentencepiece":
        assert [row.ids for row in result] == [
            SentencePieceProcessor(tokenizer_path(PIECE_MODEL)).encode(text)
        ] * 2
    else:
        expected = {
            "near_dedup": [text],
            "decontamination": [text.removesuffix(PASSAGE)] * 2,
        }.get(name, [text] * 2)
        assert [hash(row.text) for row in result] == list(map(hash, expected))

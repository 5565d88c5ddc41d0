"""Test every column-preserving operator on nulls, duplicates, a very long text, name collisions and empty input."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import pieces
from cohortcast.llm.decontamination import find_contamination, remove_contamination
from cohortcast.llm.licenses import scan_licenses
from cohortcast.llm.quality import fit_quality, score_quality
from cohortcast.llm.sharding import assign_shards
from cohortcast.llm.simhash import add_fingerprints
from cohortcast.llm.tables import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from cohortcast.llm.texts import BLOCK_BYTES
from cohortcast.llm.token_counts import count_tokens
from cohortcast.llm.toxicity import fit_toxicity, score_toxicity
from cohortcast.operators.lineage import materialize_table
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.session import started_together

CONFLICTING_COLUMNS = [
    "record",
    "size",
    "key",
    "range",
    "group",
    "label",
    "draw",
    "row",
    "metadata",
    "a.b c",
]
OUTPUT_COLUMNS = [
    "ids",
    "n_tokens",
    "n_words",
    "spans",
    "item_ids",
    "fingerprint",
    "shard",
    "slot",
    "score",
]


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def make_benchmark(docs):
    return docs.sparkSession.createDataFrame(
        [("item", "lorem dolor")], "item_id string, text string"
    )


OPERATORS = {
    "pieces": lambda docs: pieces.encode(
        docs, tokenizer_path(PIECE_MODEL), decoded=True
    ),
    "token counts": lambda docs: count_tokens(docs, tokenizer_path(BYTE_TOKENIZER), 10),
    "sharding": lambda docs: assign_shards(
        docs, 4, F.octet_length("text"), F.col("text"), F.col("doc_id")
    ),
    "licences": scan_licenses,
    "contamination": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "removal": lambda docs: remove_contamination(docs, make_benchmark(docs)),
    "fingerprints": add_fingerprints,
    "quality": lambda docs: score_quality(
        docs, fit_quality(docs, labels(docs), "label"), output="score"
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, labels(docs), "label"), output="score"
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "Lorem ipsum dolor. " * (BLOCK_BYTES // 15)])
    )
    df = spark.createDataFrame(
        [*rows, rows[4], (None, "no id")], "doc_id bigint, text string"
    )
    # Append a synthetic row whose text is invalid UTF-8.
    df = df.union(spark.sql("SELECT 99L, string(X'41FF42')"))
    return materialize_table(
        df.coalesce(1).withColumns(
            {name: F.lit("mine") for name in CONFLICTING_COLUMNS + OUTPUT_COLUMNS}
        )
    )


@pytest.fixture(scope="module")
def results(docs):
    def run_operator(operator):
        return operator(docs).toArrow(), operator(docs.limit(0)).toArrow()

    with started_together(
        {name: partial(run_operator, operator) for name, operator in OPERATORS.items()}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(docs, results, name):
    result, empty_result = results[name].result()
    assert sorted(result["doc_id"].to_pylist(), key=str) == sorted(
        docs.toArrow()["doc_id"].to_pylist(), key=str
    )
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        set(result[column].to_pylist()) == {"mine"} for column in CONFLICTING_COLUMNS
    )
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        result.column_names,
    )
    if name in ("quality", "toxicity"):
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())

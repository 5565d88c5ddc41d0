"""Validate report jobs on sample tables against reference SQL, tokenizer libraries or held-out labels."""

import hashlib
import zlib
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortcast.jobs import get_reference_sql
from cohortcast.llm import reports
from cohortcast.llm.tables import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from tests.llm.support import plain_words
from tests.llm.test_simhash import fingerprint, brute_force_components
from tests.support.compare import assert_same_rows
from tests.support.session import sample_tables_dir, started_together

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
REPORTS_WITH_SQL = [
    reports.archive_round_trip,
    reports.contamination_report,
    reports.benchmark_matches,
    reports.collocation_report,
]
SAMPLE_DATA_REPORTS = [
    *REPORTS_WITH_SQL,
    reports.piece_round_trip,
    reports.token_budget,
    reports.shard_manifest,
    reports.license_report,
    reports.quality_report,
    reports.toxicity_report,
    reports.token_record_round_trip,
    reports.nearest_neighbours,
    reports.near_duplicate_report,
]
EMPTY_TABLE_REPORTS = [
    reports.nearest_neighbours,
    reports.near_duplicate_report,
    reports.archive_round_trip,
    reports.benchmark_matches,
    reports.token_record_round_trip,
    reports.collocation_report,
]


def sample(table_name):
    return pq.read_table(f"{sample_tables_dir('sf0.01')}/{table_name}.parquet")


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(sample(name)[:0], empty_dir / f"{name}.parquet")

    def run_job(job, input_dir):
        return job(spark, str(input_dir)).toArrow()

    actions = {
        (job, "sample"): partial(run_job, job, sample_tables_dir("sf0.01"))
        for job in SAMPLE_DATA_REPORTS
    }
    actions |= {
        (job, "empty"): partial(run_job, job, empty_dir) for job in EMPTY_TABLE_REPORTS
    }
    with started_together(actions) as futures:
        yield lambda job, dataset="sample": futures[job, dataset].result()


def with_texts(result):
    joined = result.to_pandas().merge(
        sample("documents").to_pandas(), on="doc_id", validate="one_to_one"
    )
    assert len(joined) == sample("documents").num_rows
    return joined


def run_sql(job, **table_dirs):
    with duckdb.connect() as connection:
        for name, table_dir in table_dirs.items():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_dir}/{name}.parquet'"
            )
        return connection.sql(get_reference_sql(job)).to_arrow_table()


@pytest.mark.parametrize("job", REPORTS_WITH_SQL)
def test_job_matches_reference_sql(result_of, job):
    assert_same_rows(
        result_of(job),
        run_sql(job, **dict.fromkeys(TABLES, sample_tables_dir("sf0.01"))),
    )


def test_heavily_duplicated_payload_is_archived_once(strained, tmp_path):
    pages = sample("pages").to_pandas()
    pages.loc[pages.page_id % 3 == 0, "html"] = "é" * 500
    pages.to_parquet(tmp_path / "pages.parquet")
    result = reports.archive_round_trip(strained, str(tmp_path)).toArrow()
    assert_same_rows(result, run_sql(reports.archive_round_trip, pages=tmp_path))
    assert len(result["refers_to"].drop_null()) == (len(pages) - 1) // 3


@pytest.mark.parametrize("job", EMPTY_TABLE_REPORTS)
def test_empty_input_returns_no_rows(result_of, job):
    assert result_of(job, "empty").num_rows == 0


def test_piece_digests_match_sentencepiece(result_of):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    rows = with_texts(result_of(reports.piece_round_trip))
    for row, ids in zip(rows.itertuples(), tokenizer.encode(list(rows.text))):
        assert (row.n_tokens, row.bytes_spanned) == (len(ids), len(row.text.encode()))
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()
        )


def test_token_counts_match_reference_tokenizer(result_of):
    rows = with_texts(result_of(reports.token_budget))
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    encoded = tokenizer.encode_batch(list(rows.text), add_special_tokens=False)
    assert list(rows.n_tokens) == list(map(len, encoded))
    assert (rows.over_limit == (rows.n_tokens > 1024)).all()
    assert (rows.over_limit == (rows.chars_within_budget < rows.text.str.len())).all()


def test_token_records_match_reference_ids_in_order(result_of):
    rows = with_texts(result_of(reports.token_record_round_trip)).sort_values("doc_id")
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    expected_ids = [
        np.array([*enc.ids, 0], "<u4")
        for enc in tokenizer.encode_batch(list(rows.text), add_special_tokens=False)
    ]
    assert list(zip(rows.n_tokens, rows.ids_crc32)) == [
        (len(ids), zlib.crc32(ids)) for ids in expected_ids
    ]
    assert list(rows.start) == list(rows.n_tokens.cumsum() - rows.n_tokens)


def test_manifest_shards_are_balanced_by_size(result_of):
    rows = with_texts(result_of(reports.shard_manifest))
    assert list(zip(rows["size"], rows.text_crc32)) == [
        (len(b) + 1, zlib.crc32(b)) for b in map(str.encode, rows.text)
    ]
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and (sizes - sizes.mean()).abs().max() <= rows["size"].max()
    ordered_texts = rows.sort_values(["shard", "slot"]).text
    assert (
        (ordered_texts != ordered_texts.shift()).sum()
        == ordered_texts.nunique()
        < len(rows)
    )


def test_nearest_neighbours_have_high_recall_against_brute_force(result_of):
    embeddings = sample("embeddings").to_pandas().sort_values("vec_id")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    result = result_of(reports.nearest_neighbours).to_pandas().sort_values("rank")
    recalls = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        neighbours = result[result.query_id == ids[query_idx]]
        scores = vectors @ vectors[query_idx]
        scores[query_idx] = -np.inf
        assert list(neighbours["rank"]) == list(range(1, 21))
        assert list(neighbours.score) == pytest.approx(
            scores[ids.searchsorted(neighbours.vec_id)], rel=1e-12
        )
        recalls.append(
            np.isin(
                neighbours.vec_id, ids[np.argsort(-scores, kind="stable")[:20]]
            ).mean()
        )
    assert len(result) == 20 * len(recalls) and np.mean(recalls) >= 0.9


def test_fingerprints_and_components_match_brute_force(result_of):
    rows = with_texts(result_of(reports.near_duplicate_report)).sort_values("doc_id")
    fingerprints = list(map(fingerprint, rows.text))
    assert list(rows.fingerprint) == [f"{value:016x}" for value in fingerprints]
    assert list(rows.component_id) == list(
        rows.doc_id.to_numpy()[brute_force_components(fingerprints, 4)]
    )


def test_license_report_returns_notice_positions(result_of):
    notices = list(map(plain_words, reports.BASE_NOTICES))
    for row in (
        with_texts(result_of(reports.license_report)).query("n_base > 0").itertuples()
    ):
        words = plain_words(row.text)
        starts = [
            i
            for i in range(len(words))
            for notice in notices
            if words[i : i + len(notice)] == notice
        ]
        assert (row.n_words, row.first_word, row.last_word) == (
            len(words),
            starts[0],
            starts[-1],
        )


def test_license_report_counts_base_notices(result_of):
    rows = with_texts(result_of(reports.license_report))
    assert list(rows.n_base) == list(
        rows.text.str.count(r"under the MIT License|Apache License, Version 2|CC BY-NC")
    )
    assert (
        rows.first_word.isna() == (rows.base_labels == "")
    ).all() and rows.n_base.any()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in rows.itertuples()
    )


@pytest.mark.parametrize(
    "job, label, n_folds, fold",
    [
        (reports.quality_report, "quality", 4, 2),
        (reports.toxicity_report, "toxic", 5, 0),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    result_of, job, label, n_folds, fold
):
    rows = with_texts(result_of(job))
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in rows.doc_id
    ]
    held_out = pd.merge(rows[rows.held_out], sample("labels").to_pandas())
    for value in (0, 1):
        assert (held_out[held_out[label] == value].predicted == value).mean() >= 0.8
    assert (held_out[label] == held_out.predicted).mean() >= 0.95

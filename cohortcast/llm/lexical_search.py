"""Top-k document retrieval for a set of query items, using BM25 with integer arithmetic.

Documents are never shuffled. One pass reduces each document to its length and its frequencies of the query terms,
from which the corpus statistics are computed. Every task then multiplies the query term weights by its own documents'
impacts, tile by tile, and emits at most ``k`` documents per item. Items are broadcast in size-bounded partitions;
each additional partition costs another pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.ragged import (
    lengths_to_offsets,
    from_lists,
    parent_indices,
    run_offsets,
    to_lists,
)
from cohortcast.llm.ranking import top_n_per_group
from cohortcast.llm.score_tiles import (
    DOCUMENTS_PER_TILE,
    DocumentTile,
    Hits,
    item_tiles,
    merge_top_k,
    score_tile,
)
from cohortcast.llm.texts import Texts, add_text_columns
from cohortcast.operators.grouping import running_totals
from cohortcast.operators.lineage import materialize_pass

PART_BYTES = 16 * 2**20

# Task memory overhead per query term (excluding its text) and per retained hit.
_TERM_BYTES, _HIT_BYTES = 8, 24


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation k1 in tenths, and length normalisation b in percent.

    For N documents with L terms in total, a term with document frequency df has the weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms has the norm ``m = 100 - b + b * n * N div L``,
    and a term with frequency tf in it has the impact ``10^9 * tf div (1000 * tf + k1 * m)``. A score is the sum of
    weight times impact over the item's distinct terms.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must lie within 0 and 100, unlike in {self}"
            )

    def norm(self, n_documents: int, n_terms: int) -> str:
        """Return the SQL for the length norm m. Uses decimals, as the product may overflow 64 bits on large corpora."""
        scaled_length = f"CAST(n_terms AS decimal(38)) * {self.b_percent} * {n_documents} DIV {max(n_terms, 1)}"
        return f"{100 - self.b_percent} + {scaled_length}"

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    *,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each item (``item_id``, ``text``) as ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Only positive scores
    are returned, and ties are broken by ``doc_id``, which is an integer. Scores are exact.

    Null or empty text has no terms, so it never matches. Long text is not truncated, and a task needs about twenty
    times its size in memory. Documents with a null id are dropped; duplicates are counted and ranked separately.
    Item rows with the same id, including null, are merged into one item with all their terms. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"At least one document must be asked for, not {k}")
    corpus = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    indexed_items, parts = _partition_items(items, k, part_bytes)
    part_hits = (
        _search_part(corpus, indexed_items.filter(F.col("part") == part), k, scoring)
        for part in parts
    )
    ranked = top_n_per_group(
        reduce(DataFrame.union, part_hits), "item_no", [F.desc("score"), "doc_id"], k
    )
    return ranked.join(indexed_items.select("item_no", "item_id"), "item_no").select(
        "item_id", "rank", "doc_id", "score"
    )


def _partition_items(
    items: DataFrame, k: int, part_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Partition items by size. Only a partition's last item can push it over ``part_bytes``.

    Returns the items with their ``item_no``, distinct ``terms`` and ``part``, and the list of partition ids.
    """

    def tokenize(texts: Texts) -> list[pa.Array]:
        words = texts.words()
        return [to_lists(words.lowered.to_arrow().cast(pa.binary()), words.bounds)]

    tokenized = add_text_columns(
        items.select("item_id", "text"), "text", "terms array<binary>", tokenize
    )
    distinct_terms = tokenized.select(
        "item_id", F.explode("terms").alias("term")
    ).distinct()
    item_bytes = F.sum(F.octet_length("term") + _TERM_BYTES) + k * _HIT_BYTES
    with_size = distinct_terms.groupBy("item_id").agg(
        F.collect_list("term").alias("terms"), item_bytes.alias("size")
    )
    with_totals = running_totals(
        with_size, [], ["item_id"], item_no=F.lit(1), filled=F.col("size")
    )
    partitioned = with_totals.select(
        "item_no",
        "item_id",
        "terms",
        F.expr(f"(filled - size) DIV {part_bytes} AS part"),
    )
    materialized, metrics = materialize_pass(
        partitioned, parts="array_join(collect_set(string(part)), ' ')"
    )
    return materialized, sorted(map(int, metrics["parts"].split())) or [0]


def _search_part(
    corpus: DataFrame, items: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    """Return each task's top ``k`` documents per item in one item partition, as ``item_no, doc_id, score``."""
    item_table = items.select("item_no", "terms").toArrow()
    term_lists = item_table["terms"].combine_chunks()
    item_terms, vocabulary = Texts.of(term_lists.flatten()).distinct()
    postings, n_documents, n_terms = _count_terms(corpus, vocabulary.to_arrow())

    idf = F.floor(1000 * F.ln(F.lit(2.0 * n_documents + 2) / (2 * F.count("*") + 1)))
    idf_table = (
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(idf.alias("weight"))
        .toArrow()
    )
    weights = np.zeros(len(vocabulary), np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    item_offsets = lengths_to_offsets(term_lists.value_lengths().to_numpy())
    items_bc = corpus.sparkSession.sparkContext.broadcast(
        (weights, item_table["item_no"].to_numpy(), item_terms, item_offsets)
    )

    def compute_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_weights, *item_arrays = items_bc.value
        tiles = list(item_tiles(*item_arrays))
        top_hits = [Hits()] * len(tiles)
        for doc_tile in _document_tiles(batches, scoring):
            for i, tile in enumerate(tiles):
                top_hits[i] = merge_top_k(
                    top_hits[i],
                    score_tile(tile, term_weights, doc_tile),
                    doc_tile.doc_ids,
                    k,
                )
        for tile, hits in zip(tiles, top_hits):
            yield pa.record_batch(
                {
                    "item_no": tile.items[hits.rows],
                    "doc_id": hits.doc_ids,
                    "score": hits.scores,
                }
            )

    matching_docs = postings.filter("size(terms) > 0").withColumn(
        "norm", F.expr(scoring.norm(n_documents, n_terms))
    )
    return matching_docs.mapInArrow(
        compute_local_top_k, "item_no bigint, doc_id bigint, score bigint"
    )


def _count_terms(corpus: DataFrame, vocabulary: pa.Array) -> tuple[DataFrame, int, int]:
    """Materialize each document's length and vocabulary term frequencies. Also return N and L (see ``Bm25``)."""
    vocabulary_bc = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_term_freqs(texts: Texts) -> tuple[np.ndarray, pa.Array, pa.Array]:
        words = texts.words()
        term_ids = (
            pc.index_in(words.lowered.to_arrow(), vocabulary_bc.value)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab_idx = np.flatnonzero(term_ids >= 0)
        pairs = np.sort(
            parent_indices(words.bounds)[in_vocab_idx] << 32 | term_ids[in_vocab_idx]
        )
        pair_offsets = run_offsets(pairs)
        pairs = pairs[pair_offsets[:-1]]
        term_freqs = np.diff(pair_offsets).astype(np.int32)
        doc_offsets = (pairs >> 32).searchsorted(np.arange(len(texts) + 1))
        return (
            np.diff(words.bounds),
            to_lists(pairs.astype(np.int32), doc_offsets),
            to_lists(term_freqs, doc_offsets),
        )

    with_counts = add_text_columns(
        corpus,
        "text",
        "n_terms bigint, terms array<int>, counts array<int>",
        compute_term_freqs,
    )
    postings, metrics = materialize_pass(
        with_counts.drop("text"),
        n_documents="count_if(n_terms > 0)",
        n_terms="coalesce(sum(n_terms), 0)",
    )
    return postings, metrics["n_documents"], metrics["n_terms"]


def _document_tiles(
    batches: Iterator[pa.RecordBatch], scoring: Bm25
) -> Iterator[DocumentTile]:
    for batch in batches:
        for start in range(0, len(batch), DOCUMENTS_PER_TILE):
            rows = batch[start : start + DOCUMENTS_PER_TILE]
            (term_ids, offsets), (term_freqs, _) = from_lists(
                rows["terms"]
            ), from_lists(rows["counts"])
            impacts = scoring.impacts(
                term_freqs.astype(np.int64),
                rows["norm"].to_numpy()[parent_indices(offsets)],
            )
            yield DocumentTile.of(rows["doc_id"].to_numpy(), term_ids, impacts, offsets)

"""Exact integer scoring of items against documents using tiled dense matrix multiplication.

An item tile only has columns for the terms in its own items, so it stays compact regardless of vocabulary size.
Weights and impacts are integers stored as float64. Each product is limited to few enough terms that its sums stay
below 2^53, where float64 addition is exact in any order. The partial products are accumulated as integers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortcast.llm.ragged import parent_indices, run_offsets, spread

ITEMS_PER_TILE = 32
DOCUMENTS_PER_TILE = 1024
TERMS_PER_TILE = 2048

_MAX_EXACT_DOUBLE_INT = 2**53


class ItemTile(NamedTuple):
    """Sparse item-term matrix sorted by column: item ``items[rows[i]]`` contains term ``terms[columns[i]]``."""

    items: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


class DocumentTile(NamedTuple):
    """Postings sorted by term: ``terms[i]`` has impact ``impacts[i]`` in document ``doc_ids[columns[i]]``."""

    doc_ids: np.ndarray
    terms: np.ndarray
    columns: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(
        cls,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        offsets: np.ndarray,
    ) -> "DocumentTile":
        order = np.argsort(terms)
        return cls(
            doc_ids, terms[order], parent_indices(offsets)[order], impacts[order]
        )


class Hits(NamedTuple):
    """Matching documents for an item tile, sorted by row, then descending score, then ascending document id."""

    rows: np.ndarray = np.zeros(0, np.int64)
    doc_ids: np.ndarray = np.zeros(0, np.int64)
    scores: np.ndarray = np.zeros(0, np.int64)


def item_tiles(
    items: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> Iterator[ItemTile]:
    """Split items into tiles. The distinct terms of item ``i`` are ``terms[offsets[i]:offsets[i + 1]]``."""
    for start in range(0, len(items), ITEMS_PER_TILE):
        tile_offsets = offsets[start : start + ITEMS_PER_TILE + 1]
        vocabulary, columns = np.unique(
            terms[tile_offsets[0] : tile_offsets[-1]], return_inverse=True
        )
        order = np.argsort(columns)
        yield ItemTile(
            items[start : start + ITEMS_PER_TILE],
            vocabulary,
            parent_indices(tile_offsets)[order],
            columns[order],
        )


def score_tile(
    items: ItemTile, weights: np.ndarray, documents: DocumentTile
) -> np.ndarray:
    """Score each item-document pair as the exact sum of weight times impact over their shared terms."""
    max_product = int(weights[items.terms].max(initial=1)) * int(
        documents.impacts.max(initial=1)
    )
    width = min(TERMS_PER_TILE, (_MAX_EXACT_DOUBLE_INT - 1) // max_product)
    if not width:
        raise OverflowError(
            f"A weight times an impact is {max_product}, which a double cannot hold exactly"
        )
    scores = np.zeros((len(items.items), len(documents.doc_ids)), np.int64)
    for offset in range(0, len(items.terms), width):
        terms = items.terms[offset : offset + width]
        entries = slice(*items.columns.searchsorted([offset, offset + width]))
        left = np.zeros((len(items.items), len(terms)))
        left[items.rows[entries], items.columns[entries] - offset] = weights[
            items.terms[items.columns[entries]]
        ]

        starts = documents.terms.searchsorted(terms)
        lengths = documents.terms.searchsorted(terms, "right") - starts
        postings = spread(starts, lengths)
        right = np.zeros((len(terms), len(documents.doc_ids)))
        right[
            np.repeat(np.arange(len(terms)), lengths), documents.columns[postings]
        ] = documents.impacts[postings]
        scores += (left @ right).astype(np.int64)
    return scores


def merge_top_k(
    top_hits: Hits, scores: np.ndarray, doc_ids: np.ndarray, k: int
) -> Hits:
    """Merge a tile's positive scores into the running top ``k`` hits for each row.

    All ties with a row's k-th score remain candidates and are broken by document id, so the result does not depend
    on how the documents are ordered or tiled.
    """
    thresholds = np.ones(len(scores), np.int64)
    is_kth = (
        np.arange(len(top_hits.rows)) - top_hits.rows.searchsorted(top_hits.rows)
        == k - 1
    )
    thresholds[top_hits.rows[is_kth]] = top_hits.scores[is_kth]
    if len(doc_ids) > k and is_kth.sum() < len(scores):
        thresholds = np.maximum(thresholds, np.partition(scores, -k)[:, -k])
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    rows, ids, merged_scores = map(
        np.concatenate, zip(top_hits, (rows, doc_ids[columns], scores[rows, columns]))
    )
    order = np.lexsort([ids, -merged_scores, rows])
    offsets = run_offsets(rows[order])
    top_indices = order[spread(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return Hits(rows[top_indices], ids[top_indices], merged_scores[top_indices])

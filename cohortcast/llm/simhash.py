"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Exact duplicates share a fingerprint, so only distinct fingerprints are indexed. Two fingerprints within the Hamming
distance threshold must match on some blocks of bits, so each combination of blocks serves as a blocking key.
Fingerprints are sorted by key and Gray rank, then split into pages of bounded size. Each page is one tree of the index.
It is searched against itself and against any page that shares its first or last key and has a close enough root.

A large cluster of near duplicates creates a hot key spanning many pages. Instead of pairing those pages, their
fingerprints are reindexed under longer keys until no hot keys remain. This bounds the number of comparisons per page
without missing any links.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortcast.llm.components import EDGE_SCHEMA, connected_components, union_sets
from cohortcast.llm.gray_index import find_pairs_within_distance
from cohortcast.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    spread,
    to_lists,
)
from cohortcast.llm.texts import NON_SPACE, Texts, add_text_columns
from cohortcast.operators.joins import LookupTable, lookup_join
from cohortcast.operators.lineage import materialize_pass, materialize_table

PAGE_SIZE = 8192

# Up to this many pages per key, comparing them pairwise is cheaper than reindexing.
MAX_PAGES_PER_KEY = 64

_SEED = 42
_KEY_COLUMNS = ["key_mask", "key"]
_PAGE_SCHEMA = "key_mask bigint, edge_keys array<bigint>, mask bigint, pattern bigint, fingerprints array<bigint>"


def add_fingerprints(
    docs: DataFrame, shingle: int = 4, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if more than half of the shingles' XXH64 hashes have it set.

    A shingle is ``shingle`` consecutive words (all words for shorter texts) joined by spaces; every occurrence counts.
    Words are split on ASCII whitespace and only A to Z are lowercased. Null texts and texts without words give 0.
    """
    if shingle < 1:
        raise ValueError("A shingle must hold at least one word")
    return add_text_columns(
        docs,
        text,
        "fingerprint bigint",
        lambda texts: [_compute_fingerprints(texts, shingle)],
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, including those of null or empty texts.
    Long texts are not truncated, and duplicate rows are preserved. Rows with a null id are linked too, but are skipped
    when choosing the component id. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_component_ids(docs, shingle, max_distance, text, doc_id).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each ``find_near_duplicates`` component.

    All columns are preserved. If several rows tie, such as exact duplicates, only one is kept.
    """
    duplicates = _assign_component_ids(
        docs, shingle, max_distance, text, doc_id
    ).filter("n_members > 1")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("text_hash") == F.col("first_text_hash")
    )
    join_keys = ["doc_id", "text_hash"]
    canonical_counts = duplicates.groupBy(*join_keys).agg(
        F.count_if(is_canonical).alias("n_staying")
    )
    duplicate_lookup = LookupTable(canonical_counts.filter("n_staying != 1"), join_keys)
    records = docs.select(F.struct("*"), doc_id, F.xxhash64(text)).toDF(
        "record", *join_keys
    )
    deduplicated = duplicate_lookup.attach(records, "left_anti")
    ties = duplicate_lookup.rows.filter("n_staying > 1")
    if not ties.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(records, ties, join_keys, "left_semi").dropDuplicates(join_keys)
        )
    return deduplicated.select("record.*")


def _assign_component_ids(
    docs: DataFrame, shingle: int, max_distance: int, text: str, doc_id: str
) -> DataFrame:
    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        F.xxhash64(text).alias("text_hash"),
    )
    fingerprinted = materialize_table(add_fingerprints(texts, shingle).drop("text"))
    first_doc = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    ).alias("first")
    distinct_df, metrics = materialize_pass(
        fingerprinted.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("n_members")
        ),
        n_distinct="count(*)",
    )
    edges = link_fingerprints(
        distinct_df.select("fingerprint"), metrics["n_distinct"], max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Most components are singletons, so the lookup only needs those with multiple documents.
    with_roots = lookup_join(distinct_df, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_members").alias("n_members")
    )
    duplicates = lookup_join(
        with_roots.select("fingerprint", "root"),
        components.filter("n_members > 1"),
        ["root"],
        "inner",
    )
    return lookup_join(
        fingerprinted, duplicates.drop("root"), ["fingerprint"]
    ).withColumns(
        {
            "component_id": F.coalesce("first.doc_id", "doc_id"),
            "first_text_hash": F.col("first.text_hash"),
        }
    )


def link_fingerprints(
    distinct_df: DataFrame,
    n_distinct: int,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    key_pages: int = MAX_PAGES_PER_KEY,
) -> DataFrame:
    """Return edges giving the same components as all pairs within ``max_distance``, without emitting every pair."""
    searches = plan_searches(
        distinct_df, n_distinct, max_distance, page_size, key_pages
    )
    return searches.repartition("page", "other_page").mapInArrow(
        partial(_search, max_distance), EDGE_SCHEMA
    )


def plan_searches(
    distinct_df: DataFrame,
    n_distinct: int,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    key_pages: int = MAX_PAGES_PER_KEY,
) -> DataFrame:
    """Return one row per page (``fingerprints``) and one per candidate page pair (``fingerprints`` and ``others``).

    A key is hot if it spans more pages than both ``key_pages`` and ``2**max_distance``. Its fingerprints then vary
    in more than ``max_distance`` bits, which is enough to build longer keys.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits")
    key_masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in _key_masks(n_distinct, max_distance, page_size)
        )
    )
    entries = distinct_df.withColumn("key_mask", F.explode(key_masks))
    searches = []
    while True:
        pages = _build_pages(entries, page_size)
        boundary_keys = pages.withColumn(
            "key", F.explode(F.array_distinct("edge_keys"))
        )
        hot_key_counts = (
            boundary_keys.groupBy(*_KEY_COLUMNS)
            .count()
            .filter(F.col("count") > max(key_pages, 2**max_distance))
        )
        hot_keys = LookupTable(
            hot_key_counts.drop("count"), _KEY_COLUMNS, n_keys="count(*)"
        )
        searches.append(
            _pair_pages(
                pages, hot_keys.attach(boundary_keys, "left_anti"), max_distance
            )
        )
        if not hot_keys.measured["n_keys"]:
            return reduce(DataFrame.unionByName, searches)
        entries = _lengthen_keys(
            hot_keys.attach(boundary_keys, "left_semi"), max_distance
        )


def _build_pages(entries: DataFrame, page_size: int) -> DataFrame:
    ranked = entries.withColumn("gray_rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    sort_keys = [
        "key_mask",
        F.expr("fingerprint & key_mask"),
        F.col("gray_rank") < 0,
        "gray_rank",
    ]
    pages = (
        ranked.orderBy(*sort_keys)
        .select("key_mask", "fingerprint")
        .mapInArrow(partial(_paginate, page_size), _PAGE_SCHEMA)
    )
    return materialize_table(pages.withColumn("page", F.monotonically_increasing_id()))


def _pair_pages(
    pages: DataFrame, boundary_keys: DataFrame, max_distance: int
) -> DataFrame:
    """Return each page on its own, plus page pairs that share a boundary key and have roots within ``max_distance``."""
    page_roots = boundary_keys.select("page", *_KEY_COLUMNS, "mask", "pattern")
    pairs = (
        page_roots.alias("a")
        .join(page_roots.alias("b"), _KEY_COLUMNS)
        .filter(
            f"a.page < b.page AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
        )
        .selectExpr("a.page", "b.page AS other_page")
    )
    left_pages = pages.select("page", "key_mask", "fingerprints")
    right_pages = pages.selectExpr("page AS other_page", "fingerprints AS others")
    return left_pages.unionByName(
        pairs.join(left_pages, "page").join(right_pages, "other_page"),
        allowMissingColumns=True,
    )


def _lengthen_keys(hot_pages: DataFrame, max_distance: int) -> DataFrame:
    """Emit each fingerprint that matches its page's ``key`` under ``max_distance + 1`` longer key masks.

    The bits that vary within a key are assigned round-robin to that many blocks, so a close pair matches on at least one.
    """
    members = hot_pages.select(
        *_KEY_COLUMNS, F.explode("fingerprints").alias("fingerprint")
    )
    members = members.filter("fingerprint & key_mask = key")
    varying_bits = members.groupBy(*_KEY_COLUMNS).agg(
        F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    )
    bits_sql = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits_sql = (
        f"filter({bits_sql}, (bit, place) -> place % {max_distance + 1} = block)"
    )
    mask_sql = f"aggregate({block_bits_sql}, key_mask, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    masks = varying_bits.selectExpr(
        *_KEY_COLUMNS,
        f"transform(sequence(0, {max_distance}), block -> {mask_sql}) AS longer",
    )
    return (
        lookup_join(members, masks, _KEY_COLUMNS)
        .select(F.explode("longer").alias("key_mask"), "fingerprint")
        .distinct()
    )


def _key_masks(n_distinct: int, max_distance: int, page_size: int) -> list[int]:
    """Return blocking key masks such that any pair within ``max_distance`` matches under at least one.

    Such a pair matches on at least n of ``max_distance + n`` blocks. The smallest n is chosen, up to 3, for which
    random fingerprints that share a key fit in one page.
    """
    for n_equal in count(1):
        n_blocks = max_distance + n_equal
        if n_equal == 3 or n_distinct <= page_size * 2 ** (64 * n_equal // n_blocks):
            bit_offsets = [64 * block // n_blocks for block in range(n_blocks + 1)]
            block_masks = [2**end - 2**start for start, end in pairwise(bit_offsets)]
            return (
                np.array(list(map(sum, combinations(block_masks, n_equal))), np.uint64)
                .view(np.int64)
                .tolist()
            )


def _paginate(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_masks, fingerprints = (column.to_numpy() for column in batch.columns)
        offsets = np.union1d(
            run_offsets(key_masks), np.arange(0, len(batch), page_size)
        )
        starts = offsets[:-1]
        keys = fingerprints & key_masks
        ones = np.bitwise_and.reduceat(fingerprints, starts)
        zeros = np.bitwise_and.reduceat(~fingerprints, starts)
        yield pa.record_batch(
            {
                "key_mask": key_masks[starts],
                "edge_keys": np.column_stack(
                    [keys[starts], keys[offsets[1:] - 1]]
                ).tolist(),
                "mask": ones | zeros,
                "pattern": ones,
                "fingerprints": to_lists(fingerprints, offsets),
            }
        )


def _search(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each page or page pair, and link matched fingerprints to the smallest one in their local component."""
    for batch in batches:
        for key_mask, page, other_page in zip(
            batch["key_mask"].to_numpy(), batch["fingerprints"], batch["others"]
        ):
            left = page.values.to_numpy().view(np.uint64)
            right = (
                other_page.values.to_numpy().view(np.uint64)
                if other_page.is_valid
                else left
            )
            nodes, node_indices = np.unique(
                np.concatenate([left, right]).view(np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left_indices, right_indices in find_pairs_within_distance(
                left, right, max_distance, key_mask.view(np.uint64)
            ):
                roots = union_sets(
                    roots,
                    node_indices[left_indices],
                    node_indices[len(left) + right_indices],
                )
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )


def _compute_fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    words = texts.words(NON_SPACE)
    delimited = words.lowered.framed(b"", b" ")
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, shingle)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = spread(words.bounds[:-1], n_shingles)
    text_indices = parent_indices(lengths_to_offsets(n_shingles))
    starts = delimited.bounds[first_words]
    ends = delimited.bounds[first_words + widths[text_indices]] - 1
    shingles = map(
        delimited.data.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )

    # Deriving bit counts from a histogram of byte values is faster than counting bit by bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(256 * text_indices + octets, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for octets in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )

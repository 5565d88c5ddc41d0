"""Extract collocations: frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.llm.phrase_counts import ROUTE_BYTES, count_phrases
from cohortcast.llm.ranking import top_n_per_group
from cohortcast.operators.joins import LookupTable, lookup_join
from cohortcast.operators.lineage import materialize_table

_PHRASE_KEYS = ["lang", "phrase"]


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    *,
    route_bytes: int = ROUTE_BYTES,
) -> DataFrame:
    """Score each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A phrase with count ``a`` is split into left and right parts with counts ``l`` and ``r``, and each split is scored
    with ``cohesion_score``. The lowest-scoring split is used, with ties going to the leftmost. A phrase is dropped if
    a frequent longer phrase contains it and has at least ``subsumption_percent`` percent of its count.

    Returns ``lang, phrase, a, l, r, score`` and the language's total word count ``n``. See ``count_phrases`` for
    tokenization and the handling of nulls, duplicates, long texts and other columns.
    """
    counts = count_phrases(docs, max_words, min_count, route_bytes=route_bytes)
    candidates = counts.filter("n_words > 1").withColumnRenamed("count", "a")

    # The most frequent phrase containing an n-gram is always an (n+1)-gram, so longer ones need not be checked.
    subphrases_sql = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    subphrases = candidates.filter("n_words > 2").select(
        "lang", *aliased_exprs(phrase=subphrases_sql), "a"
    )
    superphrase_counts = subphrases.groupBy(*_PHRASE_KEYS).agg(
        F.max("a").alias("longer")
    )
    unsubsumed = candidates.join(superphrase_counts, _PHRASE_KEYS, "left").filter(
        f"(100 * longer >= {subsumption_percent} * a) IS NOT TRUE"
    )
    splits = unsubsumed.withColumn("k", F.expr("explode(sequence(1, n_words - 1))"))

    # Common words appear in many phrases, so this join must handle hot keys.
    part_counts = counts.filter(F.col("n_words").between(1, max_words - 1))
    part_lookup = LookupTable(
        part_counts.select("lang", F.col("phrase").alias("part"), "count"),
        ["lang", "part"],
    )
    split_parts_sql = """inline(array(
        struct(true AS is_left, substring_index(phrase, ' ', k) AS part),
        struct(false AS is_left, substring_index(phrase, ' ', k - n_words) AS part)
    ))"""
    # A large lookup join scans its input twice, first to detect hot keys. Materialize to split the phrases only once.
    split_parts = materialize_table(
        splits.selectExpr(*_PHRASE_KEYS, "a", "k", split_parts_sql)
    )
    min_score_splits = (
        part_lookup.attach(split_parts, "inner")
        .repartition(*_PHRASE_KEYS)
        .groupBy(*_PHRASE_KEYS, "a", "k")
        .agg(
            *aliased_exprs(
                l="max(count) FILTER (WHERE is_left)",
                r="max(count) FILTER (WHERE NOT is_left)",
            )
        )
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(
            F.min(F.struct(cohesion_score().alias("score"), "k", "l", "r")).alias("cut")
        )
        .select(*_PHRASE_KEYS, "a", "cut.l", "cut.r", "cut.score")
    )
    return lookup_join(
        min_score_splits,
        counts.filter("n_words = 0").select("lang", F.col("count").alias("n")),
        ["lang"],
        "inner",
    )


def cohesion_score() -> Column:
    """Compute ``floor(10^6 * a * a / (l * r))`` exactly. The score is 10^6 if the parts occur only in the phrase."""
    return F.expr(
        "CAST(a AS decimal(38)) * a * 1000000 DIV (CAST(l AS decimal(38)) * r)"
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` per language with their ``rank``, by descending score and count, then phrase bytes."""
    return top_n_per_group(
        collocations, "lang", [F.desc("score"), F.desc("a"), "phrase"], limit
    )

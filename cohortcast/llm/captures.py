"""Group WARC records into captures, regardless of their location in the archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import lookup_join
from cohortcast.operators.lineage import materialize_table

# Content records contain or reference the captured payload; companion records describe the capture.
_CONTENT_RECORD_TYPES = ("response", "revisit", "resource")
_COMPANION_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``response``, ``request``, ``metadata`` and ``original``.

    ``response`` is the response, revisit or resource record, and its id is the capture id. A request or metadata
    record belongs to the capture if either record lists the other in ``concurrent_to``, or if it references a
    companion linked that way. ``original`` is the response a revisit refers to, or null if it is not in the archives.

    A companion with multiple links uses the smallest target id, and a capture with multiple requests keeps the one
    with the smallest id. Orphaned companions form a capture with a null response. Records are deduplicated by id,
    missing ids are generated, and other record types, such as warcinfo, are dropped. Extra columns are preserved
    in the nested records. Empty input produces empty output.
    """
    record_type = F.col("record_type")
    records_with_ids = records.filter(
        record_type.isin(*_CONTENT_RECORD_TYPES, *_COMPANION_RECORD_TYPES)
    ).withColumn(
        "record_id",
        F.coalesce("record_id", F.expr("concat('<urn:uuid:', uuid(), '>')")),
    )
    materialized = materialize_table(records_with_ids)
    nested = materialized.select(
        "record_id", "record_type", F.struct("*").alias("record")
    )
    content_records = nested.filter(
        record_type.isin(*_CONTENT_RECORD_TYPES)
    ).withColumn("capture_id", F.col("record_id"))
    companion_records = nested.filter(
        record_type.isin(*_COMPANION_RECORD_TYPES)
    ).dropDuplicates(["record_id"])
    capture_records = content_records.unionByName(
        companion_records.join(_map_companions_to_captures(materialized), "record_id")
    )

    def first_record_by_id(*record_types: str):
        return F.min_by(
            "record", F.when(record_type.isin(*record_types), F.col("record_id"))
        )

    captures = capture_records.groupBy("capture_id").agg(
        first_record_by_id(*_CONTENT_RECORD_TYPES).alias("response"),
        first_record_by_id("request").alias("request"),
        F.collect_list(F.when(record_type == "metadata", F.col("record"))).alias(
            "metadata"
        ),
    )

    # Many revisits can refer to one response and skew the join key, so join them separately from the other records.
    revisits = materialized.filter(record_type == "revisit").select(
        F.col("record_id").alias("capture_id"), "refers_to"
    )
    responses = content_records.select(
        F.col("record_id").alias("refers_to"), F.col("record").alias("original")
    )
    referenced_responses = lookup_join(
        responses, revisits.select("refers_to").distinct(), ["refers_to"], "left_semi"
    )
    originals = lookup_join(
        revisits,
        referenced_responses.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "inner",
    )
    return captures.join(
        originals.drop("refers_to").dropDuplicates(["capture_id"]), "capture_id", "left"
    )


def _map_companions_to_captures(records: DataFrame) -> DataFrame:
    """Map each companion's ``record_id`` to its ``capture_id``."""
    is_content = F.col("record_type").isin(*_CONTENT_RECORD_TYPES)
    content_links = records.filter(is_content).select(
        F.explode("concurrent_to").alias("record_id"),
        F.lit(0).alias("doubt"),
        F.col("record_id").alias("partner"),
    )
    companion_links = records.filter(~is_content).select(
        "record_id",
        F.lit(1).alias("doubt"),
        F.coalesce(F.array_min("concurrent_to"), "record_id").alias("partner"),
    )
    links = content_links.unionByName(companion_links)
    preferred_partner = F.min(F.struct("doubt", "partner"))["partner"].alias("partner")
    partners = materialize_table(links.groupBy("record_id").agg(preferred_partner))

    # Many companions can reference one partner, but few partners are companions themselves, so the lookup is small.
    next_hops = partners.select(
        F.col("record_id").alias("partner"), F.col("partner").alias("beyond")
    )
    resolved_links = lookup_join(
        partners,
        next_hops.join(partners.select("partner").distinct(), "partner", "left_semi"),
        ["partner"],
    )
    return resolved_links.select(
        "record_id", F.coalesce("beyond", "partner").alias("capture_id")
    )

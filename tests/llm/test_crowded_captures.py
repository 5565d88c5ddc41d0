"""Test capture assembly with a skewed join key, where most records reference the same record."""

from cohortcast.llm.captures import assemble_captures

RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, refers_to string"


def test_many_records_resolve_to_capture_via_one_request(spark, strained):
    rows = [
        ("page", "response", [], None),
        ("asked", "request", ["page"], None),
        ("stray", "metadata", None, None),
    ]
    rows += [(f"note-{i}", "metadata", ["asked"], None) for i in range(500)]
    for session in (spark, strained):
        captures = assemble_captures(session.createDataFrame(rows, RECORDS_SCHEMA))
        result = captures.selectExpr(
            "capture_id", "request.record_id", "size(metadata)"
        ).collect()
        assert sorted(map(tuple, result)) == [
            ("page", "asked", 500),
            ("stray", None, 1),
        ]

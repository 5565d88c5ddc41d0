from cohortcast.operators.joins import LookupTable
from cohortcast.settings import BROADCAST_BYTES


def test_numeric_array_size_is_estimated_in_bytes_not_string_length(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 10_000)

    def is_broadcastable(array_expr):
        return LookupTable(
            session.range(11).selectExpr("id", f"if(id > 0, {array_expr}, NULL) AS w"),
            ["id"],
        ).is_small

    assert is_broadcastable("array_repeat(1 / 3, 100)")
    assert not is_broadcastable("array_repeat(0D, 200)")

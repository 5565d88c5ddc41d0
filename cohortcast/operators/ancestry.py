"""Find the root of each node in a forest stored as (node, parent) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.lineage import materialize_pass


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Follow ``parent`` links to return the ``root`` of each ``node`` and its distance from that root, ``n_hops``.

    Both are null for nodes in or descended from a cycle. A root has a null parent or no row of its own.

    Uses pointer jumping, so a tree of depth d takes about log2(d) iterations. The unresolved node closest to a root
    always reaches it in the next iteration, so if an iteration resolves no nodes, only cycles remain.
    """
    initial_cols = aliased_exprs(
        ancestor="coalesce(parent, node)",
        n_hops="bigint(parent IS NOT NULL)",
        at_root="parent IS NULL",
    )
    paths_df = parents_df.select("node", *initial_cols)
    while True:
        ancestors_df = paths_df.select(
            *aliased_exprs(ancestor="node", above="struct(ancestor, n_hops, at_root)")
        )
        advanced_df = lookup_join(
            paths_df.filter("NOT at_root"), ancestors_df, ["ancestor"]
        ).select(
            "node",
            *aliased_exprs(
                ancestor="coalesce(above.ancestor, ancestor)",
                n_hops="n_hops + coalesce(above.n_hops, 0)",
                at_root="coalesce(above.at_root, true)",
                moved="true",
            ),
        )
        resolved_df = paths_df.filter("at_root").withColumn("moved", F.lit(False))
        paths_df, metrics = materialize_pass(
            resolved_df.unionByName(advanced_df),
            n_open="count_if(NOT at_root)",
            n_arrived="count_if(moved AND at_root)",
        )
        if not metrics["n_open"] or not metrics["n_arrived"]:
            break
    return paths_df.select(
        "node",
        *aliased_exprs(
            root="if(at_root, ancestor, NULL)", n_hops="int(if(at_root, n_hops, NULL))"
        ),
    )

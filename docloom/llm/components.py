"""Group duplicate pairs into connected components and select a representative for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.operators.graph import connected_components
from docloom.operators.joins import lookup_join
from docloom.scratch import materialize


def find_connected_components(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Materialize ``(node, least)``, the minimum rank in each node's component, from ``(a, b)`` and ``(node, rank)``."""
    members = materialize(connected_components(edges).join(ranks, "node"), "members")
    min_ranks = materialize(
        members.groupBy("component").agg(F.min("rank").alias("least")), "least"
    )
    return materialize(
        lookup_join(members, min_ranks, "component").select("node", "least"), "groups"
    )

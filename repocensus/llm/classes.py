"""Cluster documents by the edges between their fingerprints and select representatives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repocensus.distributed.components import find_connected_components
from repocensus.distributed.skew import spread_join
from repocensus.llm.columns import wrap_in_struct, document_key
from repocensus.scratch import staged


def first_document_per_group(documents: DataFrame, group_column: str) -> DataFrame:
    """Return the ``document`` key with the smallest ID in each group. Null IDs sort last."""
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    return documents.groupBy(group_column).agg(
        F.min(sort_key)["document"].alias("document")
    )


def find_cluster_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map ``node, document`` rows to ``node, leader``, the first document in each component."""
    components = nodes.select("node", "document").join(
        find_connected_components(edges), "node", "left"
    )
    components = staged(components.withColumn("root", F.coalesce("root", "node")))
    representatives = staged(
        first_document_per_group(components, "root").withColumnRenamed(
            "document", "leader"
        )
    )
    return spread_join(components, representatives, ["root"]).select("node", "leader")


def keep_representatives(documents: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return one row of ``documents`` for each distinct ``leader``, dropping duplicate rows."""
    representative_keys = representatives.select(
        F.col("leader").alias("document")
    ).distinct()
    wrapped = wrap_in_struct(documents, document=document_key())
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    deduplicated = wrapped.withColumn("repeat", row_number).filter(F.col("repeat") == 1)
    return deduplicated.join(representative_keys, "document", "semi").select("row.*")

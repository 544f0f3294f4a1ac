"""Groups of records linked through shared values.

Each link value joins its records to the smallest one among them, a ``min``
that combines map-side, so a value shared by a third of all records gives one
short edge per record and never gathers them in one task.  The groups are the
connected components of these edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.workspace import materialize


def linked_groups(records: DataFrame, links: DataFrame, record: str, link: str) -> DataFrame:
    """``(record, cluster_id)``: the smallest record id of each record's group.

    ``records`` lists every record id; ``links`` holds ``(record, link)``
    pairs.  Records without links form their own group.
    """
    links = materialize(links.select(record, link), "record_links")
    first = links.groupBy(link).agg(F.min(record).alias("__first"))
    edges = links.join(first, link).where(F.col(record) != F.col("__first")).select(record, "__first")
    groups = connected_components(edges, record, "__first").withColumnsRenamed({"node": record, "component": "__group"})
    return records.select(record).distinct().join(groups, record, "left").select(
        record, F.coalesce("__group", record).alias("cluster_id")
    )

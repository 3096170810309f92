"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``root`` for every node of a link; nodes without links are not
    listed.  Every pass takes the smallest label among a node's neighbours and
    then that label's own label, so long chains shrink fast.  The links and
    labels stay in the cluster; only the count of changed labels is fetched.
    """
    both = written(
        links.filter("a <> b").select("a", "b")
        .union(links.filter("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                     .select("node", F.least("node", "least").alias("root")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("root").alias("old"),
                                                 F.least("root", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("root").alias("far"))
        step = written(lower.join(jump, "via", "left")
                       .select("node", "old", F.least("via", "far").alias("root")), "labels")
        labels = step.select("node", "root")
        if step.filter("old <> root").isEmpty():
            return labels

"""Classification rules: a small Gini tree over all thresholds, given as a table of bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.cleaning import q
from tablelearn.operators.ordering import running_totals

#: Splits by node: "" is the root, "0" its lower and "1" its upper side, and so on.
Splits = dict[str, tuple[str, float]]


def node_of(splits: Splits, node: str = "") -> Column:
    """The leaf that a row belongs to.  Missing values count as larger than all others."""
    if node not in splits:
        return F.lit(node)
    measure, limit = splits[node]
    lower = F.coalesce(q(measure) <= F.lit(limit), F.lit(False))
    return F.when(lower, node_of(splits, node + "0")).otherwise(node_of(splits, node + "1"))


def fit_splits(df: DataFrame, measures: list[str], label: str, depth: int = 3) -> Splits:
    """Best split of every node down to ``depth``, each chosen among all values of all measures.

    A split is taken where it lowers the Gini impurity most; ties go to the
    earlier measure, then to the lower value.  One level of the tree is one
    distributed run through the sorted values with running counts per label.
    """
    labels = [r[0] for r in df.select(q(label)).distinct().orderBy(q(label)).collect()]
    counts = [f"n{i}" for i in range(len(labels))]
    splits: Splits = {}
    for level in range(depth):
        here = df.withColumn("node", node_of(splits)).filter(F.length("node") == level)
        cells = F.array(*[F.struct(F.lit(i).alias("measure"), F.coalesce(q(m).cast("double"), F.lit(float("nan"))).alias("value"))
                          for i, m in enumerate(measures)])
        long = here.select("node", *[q(label).eqNullSafe(F.lit(x)).cast("int").alias(n) for n, x in zip(counts, labels)], F.inline(cells))
        total = here.groupBy("node").agg(*[F.count_if(q(label).eqNullSafe(F.lit(x))).alias(f"all_{n}") for n, x in zip(counts, labels)])
        # ``total`` has at most 2**depth rows.
        swept = running_totals(long, ["node", "measure"], "value", counts).join(F.broadcast(total), "node")
        below = [F.col(n).cast("double") for n in counts]
        whole = [F.col(f"all_{n}").cast("double") for n in counts]
        above = [t - b for t, b in zip(whole, below)]
        # The impurity falls as the sum of squared label counts over rows rises.
        unity = lambda parts: F.try_divide(sum(x * x for x in parts), sum(parts))
        best = (swept.select("node", "measure", "value", (unity(below) + unity(above)).alias("after"), unity(whole).alias("before"))
                .filter(F.col("after") > F.col("before") * (1 + 1e-12))
                .groupBy("node").agg(F.min(F.struct(-F.col("after"), "measure", "value")).alias("best")).collect())
        splits |= {r["node"]: (measures[r["best"]["measure"]], r["best"]["value"]) for r in best}
    return splits


def _bounds(splits: Splits, node: str) -> dict[str, tuple[float | None, float | None]]:
    """Tightest (above, up to) of every measure tested on the way to ``node``."""
    found: dict[str, tuple[float | None, float | None]] = {}
    for i, side in enumerate(node):
        measure, limit = splits[node[:i]]
        above, up_to = found.get(measure, (None, None))
        # A later split of the same measure lies within the earlier bounds.
        found[measure] = (above, limit) if side == "0" else (limit, up_to)
    return found


def rule_table(df: DataFrame, splits: Splits, label: str) -> DataFrame:
    """One row per leaf and tested measure: leaf, measure, above, up_to, the most frequent label, rows, purity.

    A row belongs to a leaf when above < x <= up_to for each of its measures.
    Leaves count from 0, the lower side of each split first; ties between
    labels go to the smaller.  A tree without splits is one leaf without bounds.
    """
    leaves = sorted({n + side for n in splits for side in "01"} - set(splits)) or [""]
    rows = [(n, i, m, *pair) for i, n in enumerate(leaves) for m, pair in (_bounds(splits, n) or {None: (None, None)}).items()]
    bounds = df.sparkSession.createDataFrame(rows, "node string, leaf int, measure string, above double, up_to double")
    sizes = df.groupBy(node_of(splits).alias("node"), q(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.groupBy("node").agg(F.sum("n").alias("rows"), F.min(F.struct(-F.col("n"), "label")).alias("best"))
    return bounds.join(common, "node").select(
        "leaf", "measure", "above", "up_to", F.col("best.label").alias(label), "rows", (-F.col("best.col1") / F.col("rows")).alias("purity"))

"""Near-duplicate embeddings: int8 tile products with error bounds, exact cosines where they leave doubt."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import table, with_groups, written
from tablelearn.llm.components import connected_components

#: Distinct vectors on either side of one tile.
TILE = 2048
#: Pairs that are computed in full at a time.
PAIRS = 1 << 17


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, scales and the exact length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(one: np.ndarray, two: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs whose double-precision cosine is at least ``limit``.

    With u = q + e, the product u.v differs from that of the int8 vectors by at
    most |e_u| |v| + |q_u| |e_v| <= |e_u| + (1 + |e_u|) |e_v|.  Only pairs that
    this bound cannot rule out are computed in full.
    """
    size = [np.linalg.norm(x, axis=1) for x in (one, two)]
    (a, scale_a, off_a), (b, scale_b, off_b) = (quantised(x / n[:, None]) for x, n in zip((one, two), size))
    # Sums of int8 products stay below 2**24 for up to 1,040 dimensions, so float32 holds them exactly.
    kind = np.float32 if one.shape[1] <= 1040 else np.float64
    about = (a.astype(kind) @ b.astype(kind).T) * scale_a[:, None].astype(kind) * scale_b.astype(kind)
    found = []
    step = max(PAIRS // max(len(two), 1), 1)
    for start in range(0, len(one), step):
        off = off_a[start:start + step, None]
        i, j = np.nonzero(about[start:start + step] >= limit - (off + (1 + off) * off_b + 1e-5))
        i += start
        cosine = np.einsum("ij,ij->i", one[i], two[j]) / (size[0][i] * size[1][j])
        found.append((i[cosine >= limit], j[cosine >= limit]))
    return tuple(np.concatenate(x) for x in zip(*found))


def spanning_links(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect the same numbers (below ``count``) as all links (a[k], b[k]) do."""
    root = np.arange(count)
    while True:
        before, least = root, np.minimum(root[a], root[b])
        root = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            other = np.flatnonzero(root != np.arange(count))
            return other, root[other]


def vector_duplicates(vectors: DataFrame, limit: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``limit``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Returns for every
    row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest vec_id reachable) and ``kept``.  Rows with a null label, or a
    vector that is null, empty, zero or holds null or non-finite numbers, link
    with nothing, nor do vectors of different lengths.

    Equal vectors count as one with a number of copies.  Distinct ones meet in
    tiles of bounded size; a tile returns counts and, for each vector, its
    first partner on the other side, not all pairs.
    """
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    key = F.when(F.coalesce(usable, F.lit(False)), F.sha2(F.concat_ws(
        ",", F.col("label").cast("string"), F.transform("embedding", lambda x: (x + 0).cast("string"))), 256))
    rows = vectors.select("vec_id", "embedding", "label", key.alias("node"))
    distinct = written(rows.filter("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.first("label").alias("label"), F.count("*").alias("copies"),
        F.min("vec_id").alias("least")).withColumn("width", F.size("embedding")), "vectors")
    distinct = distinct.withColumn("kind", F.struct("label", "width"))
    parts = distinct.groupBy("kind").agg(F.count("*").alias("size"), F.ceil(F.count("*") / TILE).alias("parts"))
    placed = with_groups(distinct, parts, "kind", "size").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    # A row of part p is the first side of tiles (p, p..) and the second of tiles (..p, p).
    first = placed.select("*", F.explode(F.sequence("part", F.col("parts") - 1)).alias("other"), F.lit(0).alias("side"))
    second = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "part")).alias("other"), F.lit(1).alias("side"))
    tiles = (first.withColumns({"i": F.col("part"), "j": F.col("other")}).union(
        second.withColumns({"i": F.col("other"), "j": F.col("part")}))
        .select("label", "width", "i", "j", "side", "node", "embedding", "copies"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        own = tile["i"].iloc[0] == tile["j"].iloc[0]
        one, two = tile[tile["side"] == 0], tile[tile["side"] == 1]
        if not len(one) or not len(two):
            return pd.DataFrame({"node": [], "partner": [], "links": []})
        i, j = linked_pairs(*(np.stack(x["embedding"].to_numpy()).astype(float) for x in (one, two)), limit)
        names = one["node"].to_numpy(), two["node"].to_numpy()
        apart = names[0][i] != names[1][j]
        i, j = i[apart], j[apart]
        found = []
        for side, (a, b, mine, others) in enumerate([(i, j, 0, two), (j, i, 1, one)][:1 if own else 2]):
            links = np.bincount(a, others["copies"].to_numpy()[b], len(names[mine])).astype(np.int64)
            found.append(pd.DataFrame({"node": names[mine], "partner": None, "links": links})[links > 0])
        # Few links per tile keep every connection without returning every pair.
        codes, all_names = pd.factorize(np.concatenate(names))
        a, b = spanning_links(codes[i], codes[len(one) + j], len(all_names))
        found.append(pd.DataFrame({"node": all_names[a], "partner": all_names[b], "links": 0}))
        return pd.concat(found)

    found = written(tiles.groupBy("label", "width", "i", "j").applyInPandas(
        compare, "node string, partner string, links long"), "vector_links")
    labels = connected_components(found.filter("partner is not null").select(F.col("node").alias("a"), F.col("partner").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.select("node", "least", "copies").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = named.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    known = with_groups(named, heads, "root", "members").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("vec_id", "node").join(known, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within each label."""
    return vector_duplicates(table(spark, folder, "embeddings"))

"""Isolation forest for anomaly detection on numeric feature arrays.

Training is split into Spark steps:

1. **Sampling.** One seeded hash per row draws a pool of about
   ``2 * trees * psi`` rows, written once; each tree then takes the ``psi``
   pool rows with the smallest seeded hash ``u(seed, tree, key)``, found
   exactly after thinning to about ``trees * psi`` candidates. Each tree's
   sample is a uniform draw without replacement from all rows, the data is
   hashed once per row (not once per tree), and nothing depends on
   partitioning.
2. **Growing.** ``groupBy(tree_id).applyInPandas`` grows each tree with NumPy
   from a generator seeded by ``(seed, tree_id)``. A tree has at most
   ``2 ** (max_depth + 1) - 1`` nodes, so the model is bounded by its
   parameters, not by the data.
3. **Scoring.** The node table is broadcast (its size is bounded as above) and
   a pandas UDF walks all trees for a whole Arrow batch at once.

A row's path length in a tree is its leaf depth plus ``c(leaf size)``, with
``c(n) = 2 (ln(n - 1) + 0.5772156649) - 2 (n - 1) / n`` for ``n > 2``,
``c(2) = 1`` and ``c(n) = 0`` for ``n <= 1``; the score is
``2 ** (-mean path length / c(psi))``.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlab.functions.columns import literal_rows

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("size", T.LongType()),
    T.StructField("feature", T.IntegerType()), T.StructField("split", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
])


def average_path_length(n):
    """``c(n)``, the mean path length of an unsuccessful search in a binary
    search tree of ``n`` nodes; works on scalars and NumPy arrays."""
    n = np.asarray(n, dtype=np.float64)
    safe = np.maximum(n, 3.0)
    big = 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe
    return np.where(n > 2, big, np.where(n == 2, 1.0, 0.0))


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 100
    max_samples: int = 256
    contamination: float = 0.1
    seed: int = 1
    max_depth: int | None = None  # default: ceil(log2(max_samples))

    @property
    def height_limit(self) -> int:
        if self.max_depth is not None:
            return self.max_depth
        return int(math.ceil(math.log2(max(self.max_samples, 2))))


@dataclass
class IsolationForestModel:
    """A fitted forest: its node table, sample size, parameters and, once
    fixed, the score threshold."""

    nodes: DataFrame
    psi: int
    params: ForestParams
    threshold: float | None = None
    local_nodes: pa.Table | None = None

    def node_table(self) -> pa.Table:
        """The node table on the driver; its size is bounded by the parameters."""
        if self.local_nodes is None:
            max_nodes = self.params.num_trees * (2 ** (self.params.height_limit + 1) - 1)
            local = self.nodes.limit(max_nodes + 1).toArrow()
            if local.num_rows > max_nodes:
                raise ValueError("node table is larger than the forest parameters allow")
            self.local_nodes = local
        return self.local_nodes

    def node_frame(self) -> pd.DataFrame:
        return self.node_table().to_pandas()

    def score(self, df: DataFrame, features_col: str = "features",
              out: str = "outlier_score") -> DataFrame:
        return score(self, df, features_col, out)


# ------------------------------------------------------------------ sampling


def _uniform(seed: int, tree: Column, key: Column) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of (tree, key)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), tree, key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


POOL_FACTOR = 2.0
POOL_SALT = -1


def draw_samples(rows: DataFrame, params: ForestParams, key: str,
                 features_col: str = "features", pool_dir: str | None = None
                 ) -> tuple[DataFrame, int]:
    """Each tree's sample of ``psi = min(max_samples, n)`` rows, drawn without
    replacement. Returns ``(tree_id, u, key, features)`` rows and ``psi``.
    Rows with equal ``key`` are copies and count once.

    One seeded hash per row picks a pool of about ``POOL_FACTOR * trees * psi``
    rows, written once to ``pool_dir`` (a new folder under the shared
    checkpoint folder by default); when that is not fewer than all rows, the
    rows themselves are the pool. Within the pool
    each tree takes the ``psi`` rows with the smallest hash ``u(seed, tree,
    key)``; candidates are first thinned by ``u < q`` with ``q`` a little above
    ``psi / pool``, and ``q`` is raised until every tree has ``psi``
    candidates, so the result is exactly the bottom ``psi``. Every step
    depends on keys, values and the seed only, never on partitioning.
    """
    from pitchlab.session import run_dir

    spark = rows.sparkSession
    n = rows.select(key).distinct().count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(params.max_samples, n)
    trees = params.num_trees
    share = min(1.0, POOL_FACTOR * trees * psi / n)
    pool = rows.select(F.col(key).alias("key"), F.col(features_col).alias("features"))
    size = n
    if share < 1.0:
        picked = pool.where(_uniform(params.seed, F.lit(POOL_SALT), F.col("key")) < share).dropDuplicates(["key"])
        pool_dir = pool_dir or run_dir(spark, "forest_pool")
        picked.write.mode("overwrite").parquet(pool_dir)
        pool = spark.read.parquet(pool_dir)
        size = pool.count()
    if share == 1.0 or size < psi:
        # A pool short of psi rows (possible only by chance) falls back to all rows.
        pool = rows.select(F.col(key).alias("key"), F.col(features_col).alias("features")).dropDuplicates(["key"])
        size = n
    fraction = min(1.0, (psi + 6.0 * math.sqrt(psi) + 16.0) / size)
    ids = F.sequence(F.lit(0), F.lit(trees - 1))
    while True:
        candidates = pool.select(
            "key", "features",
            F.explode(F.filter(ids, lambda t: _uniform(params.seed, t, F.col("key")) < fraction))
            .alias("tree_id"))
        if fraction < 1.0:
            counts = candidates.groupBy("tree_id").count().collect()
            if len(counts) < trees or min(r["count"] for r in counts) < psi:
                fraction = min(1.0, fraction * 2.0)
                continue
        candidates = candidates.withColumn(
            "u", _uniform(params.seed, F.col("tree_id"), F.col("key")))
        rank = F.row_number().over(Window.partitionBy("tree_id").orderBy("u", "key"))
        sample = candidates.withColumn("rank", rank).where(F.col("rank") <= psi).select(
            F.col("tree_id").cast("int"), "u", "key", "features")
        return sample, psi


# ------------------------------------------------------------------ growing


def grow_tree(x: np.ndarray, tree_id: int, seed: int, height_limit: int) -> list[tuple]:
    """Grow one isolation tree on the sample ``x`` (rows by features).

    Nodes are numbered in breadth-first order. A node splits while it holds
    more than one distinct row and is above the height limit: it picks one
    of the features that vary among its rows and a split uniform between
    their minimum and maximum; rows below the split go left.
    """
    rng = np.random.default_rng([seed, tree_id])
    nodes: list[list] = []
    queue = [(np.arange(x.shape[0]), 0)]
    nodes.append([tree_id, 0, 0, x.shape[0], None, None, None, None])
    head = 0
    while head < len(queue):
        idx, depth = queue[head]
        node = nodes[head]
        head += 1
        if depth >= height_limit or idx.size <= 1:
            continue
        block = x[idx]
        lo, hi = block.min(axis=0), block.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            continue
        f = int(varying[rng.integers(varying.size)])
        split = float(rng.uniform(lo[f], hi[f]))
        while split <= lo[f]:
            split = float(rng.uniform(lo[f], hi[f]))
        go_left = block[:, f] < split
        for part in (idx[go_left], idx[~go_left]):
            nodes.append([tree_id, len(nodes), depth + 1, part.size, None, None, None, None])
            queue.append((part, depth + 1))
        node[4], node[5], node[6], node[7] = f, split, len(nodes) - 2, len(nodes) - 1
    return [tuple(n) for n in nodes]


def grow_forest(samples: DataFrame, params: ForestParams) -> DataFrame:
    """Grow every tree from its sample in parallel, one group per tree."""
    seed, limit = params.seed, params.height_limit

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["u", "key"], kind="stable")
        x = np.array(pdf["features"].tolist(), dtype=np.float64)
        rows = grow_tree(x, int(pdf["tree_id"].iloc[0]), seed, limit)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


def fit(rows: DataFrame, params: ForestParams = ForestParams(), key: str = "reading_id",
        features_col: str = "features") -> IsolationForestModel:
    """Fit a forest on ``rows`` (a key column and a numeric array column).

    The trees are grown once and brought to the driver (at most
    ``num_trees * (2 ** (height + 1) - 1)`` nodes, whatever the data size);
    scoring and saving use that one copy.
    """
    samples, psi = draw_samples(rows, params, key, features_col)
    grown = IsolationForestModel(grow_forest(samples, params), psi, params)
    local = grown.node_table()
    nodes = rows.sparkSession.createDataFrame(local)
    return IsolationForestModel(nodes, psi, params, local_nodes=local)


# ------------------------------------------------------------------ scoring


def _forest_arrays(nodes: pd.DataFrame, height_limit: int) -> dict[str, np.ndarray]:
    trees = sorted(nodes["tree_id"].unique())
    width = int(nodes["node_id"].max()) + 1
    shape = (len(trees), width)
    feature = np.full(shape, -1, dtype=np.int64)
    split = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    leaf_h = np.zeros(shape)
    pos = {t: i for i, t in enumerate(trees)}
    t_idx = nodes["tree_id"].map(pos).to_numpy()
    n_idx = nodes["node_id"].to_numpy()
    internal = nodes["feature"].notna().to_numpy()
    feature[t_idx[internal], n_idx[internal]] = nodes["feature"][internal].astype(np.int64)
    split[t_idx[internal], n_idx[internal]] = nodes["split"][internal].astype(np.float64)
    left[t_idx[internal], n_idx[internal]] = nodes["left"][internal].astype(np.int64)
    right[t_idx[internal], n_idx[internal]] = nodes["right"][internal].astype(np.int64)
    leaf_h[t_idx, n_idx] = nodes["depth"].to_numpy() + average_path_length(nodes["size"].to_numpy())
    return {"feature": feature, "split": split, "left": left, "right": right, "leaf_h": leaf_h,
            "steps": np.array(height_limit)}


def path_lengths(x: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees of ``forest``."""
    n_trees = forest["feature"].shape[0]
    rows = x.shape[0]
    node = np.zeros((n_trees, rows), dtype=np.int64)
    tree = np.arange(n_trees)[:, None]
    for _ in range(int(forest["steps"])):
        f = forest["feature"][tree, node]
        internal = f >= 0
        value = x[np.arange(rows)[None, :], np.where(internal, f, 0)]
        go_left = value < forest["split"][tree, node]
        child = np.where(go_left, forest["left"][tree, node], forest["right"][tree, node])
        node = np.where(internal, child, node)
    return forest["leaf_h"][tree, node].mean(axis=0)


def score(model: IsolationForestModel, df: DataFrame, features_col: str = "features",
          out: str = "outlier_score") -> DataFrame:
    """Add the outlier score of each row's feature array."""
    spark = df.sparkSession
    forest = spark.sparkContext.broadcast(
        _forest_arrays(model.node_frame(), model.params.height_limit))
    norm = float(average_path_length(model.psi))

    @F.arrow_udf(T.DoubleType())
    def outlier_score(features: pa.Array) -> pa.Array:
        if len(features) == 0:
            return pa.array([], pa.float64())
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        h = path_lengths(x, forest.value)
        return pa.array(np.power(2.0, -h / norm) if norm > 0 else np.ones(len(h)))

    return df.withColumn(out, outlier_score(F.col(features_col)))


def spread(df: DataFrame) -> DataFrame:
    """Deal a scanned table to all cores if its files give fewer tasks, as
    scoring is compute-heavy. Only for tables read without a shuffle: counting
    the partitions behind one runs everything before it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


# ------------------------------------------------------------------ threshold


def kth_smallest(df: DataFrame, col: str, k: int | None = None, fraction: float | None = None,
                 buckets: int = 1024, direct: int = 4096) -> tuple[float, int]:
    """The value at 1-based position ``k`` of ``col`` in ascending order,
    exactly, and the number of non-null values. With ``fraction`` instead of
    ``k``, the position is ``ceil(fraction * n)``.

    Narrows the range by equal-width bucket counts (one small grouped
    aggregate per round) until few distinct values remain, then reads their
    counts. No round brings more than ``buckets`` or about ``direct`` rows to
    the driver, whatever the data size.
    """
    part = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    skipped = 0
    total = None
    for _ in range(80):
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                         F.max("v").alias("hi"),
                         F.approx_count_distinct("v").alias("d")).first()
        if total is None:
            total = stats["n"]
            if k is None:
                k = max(1, math.ceil(fraction * total - 1e-9))
        if stats["n"] == 0 or k > total:
            raise ValueError("position is beyond the rows")
        if stats["d"] <= direct or stats["lo"] == stats["hi"]:
            seen = skipped
            for row in part.groupBy("v").count().orderBy("v").toLocalIterator():
                seen += row["count"]
                if seen >= k:
                    return float(row["v"]), total
            raise ValueError("position is beyond the rows")
        lo, hi = float(stats["lo"]), float(stats["hi"])
        width = (hi - lo) / buckets
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
        counts = part.groupBy(bucket.alias("b")).count().orderBy("b").collect()
        seen = skipped
        chosen = None
        for row in counts:
            if seen + row["count"] >= k:
                chosen = row["b"]
                break
            seen += row["count"]
        skipped = seen
        part = part.where(bucket == F.lit(chosen))
    raise RuntimeError("quantile search did not converge")


def fix_threshold(scored: DataFrame, contamination: float = 0.1,
                  col: str = "outlier_score") -> tuple[float, int]:
    """The score at 1-based position ``ceil((1 - contamination) * n)`` in
    ascending order, and ``n``: scores at or above it flag the outliers."""
    return kth_smallest(scored, col, fraction=1.0 - contamination)


# ------------------------------------------------------------------ storage


def save(model: IsolationForestModel, path: str) -> None:
    """Save the node table (Parquet) and the parameters with the sample size
    and threshold (JSON), overwriting whatever is at ``path``."""
    spark = model.nodes.sparkSession
    model.nodes.write.mode("overwrite").parquet(f"{path}/nodes")
    meta = dict(asdict(model.params), psi=model.psi, threshold=model.threshold)
    literal_rows(spark, [(json.dumps(meta),)], "value STRING").write.mode(
        "overwrite").text(f"{path}/metadata")


def load(spark: SparkSession, path: str) -> IsolationForestModel:
    """Load a model written by :func:`save`."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
    psi, threshold = meta.pop("psi"), meta.pop("threshold")
    nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
    return IsolationForestModel(nodes, psi, ForestParams(**meta), threshold)


def flag(scored: DataFrame, threshold: float, col: str = "outlier_score",
         out: str = "predicted_label") -> DataFrame:
    """Add ``predicted_label``: 1.0 when the score reaches the threshold."""
    return scored.withColumn(out, F.when(F.col(col) >= F.lit(threshold), 1.0).otherwise(0.0))

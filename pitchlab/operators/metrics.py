"""Evaluation metrics as DataFrame aggregations.

Classification metrics group the scored rows by distinct score first, so the
running sums behind the threshold curve and both areas run over one row per
distinct score (two rows for hard 0/1 predictions), not over the data; the
running sums use a range-sorted ranking and each curve row carries its own
trapezoid segments, so no step needs a whole group in one task. Every
metric accepts ``by`` columns to evaluate several models in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.functions.ranking import ranked


def _keyed(scored: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Group columns to use: ``by``, or a constant key when there are none."""
    if by:
        return scored, list(by)
    return scored.withColumn("__all", F.lit(0)), ["__all"]


def _curve(scored: DataFrame, score_col: str, label_col: str, keys: list[str]) -> DataFrame:
    """The threshold curve with, on every row, the trapezoid segments that end
    at its point.

    The point before step ``i`` has this row's running counts minus this
    score's own counts, so both segments are computed from the row itself;
    the previous point's values come out bit for bit as on the previous row.
    """
    is_pos = (F.col(label_col) == 1).cast("bigint")
    right = (F.col(score_col) == F.col(label_col).cast("double")).cast("bigint")
    per_score = scored.groupBy(*keys, F.col(score_col).cast("double").alias("threshold")).agg(
        F.sum(is_pos).alias("n_pos"), F.sum(1 - is_pos).alias("n_neg"),
        F.sum(right).alias("n_right"))
    curve = ranked(per_score, keys, [F.desc("threshold")], sums=["n_pos", "n_neg", "n_right"],
                   rank_col="step").select(
        *keys, "step", "threshold", "n_pos", "n_neg", F.col("running_n_pos").alias("tp"),
        F.col("running_n_neg").alias("fp"), F.col("total_n_pos").alias("pos"),
        F.col("total_n_neg").alias("neg"), F.col("total_n_right").alias("right"))
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    tp0, fp0 = tp - F.col("n_pos"), fp - F.col("n_neg")
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, pos)
    # Before the first step the curve starts at (0, first precision).
    precision0 = F.coalesce(F.try_divide(tp0, tp0 + fp0), precision)
    recall0 = F.try_divide(tp0, pos)
    fpr, tpr = F.try_divide(fp, neg), F.try_divide(tp, pos)
    fpr0, tpr0 = F.try_divide(fp0, neg), F.try_divide(tp0, pos)
    return curve.select(
        *keys, "step", "threshold", precision.alias("precision"), recall.alias("recall"),
        F.when(precision + recall == 0, F.lit(0.0))
        .otherwise(2 * precision * recall / (precision + recall)).alias("f1"),
        "tp", "fp", "pos", "neg", "right",
        ((recall - recall0) * (precision + precision0) / 2.0).alias("pr_segment"),
        ((fpr - fpr0) * (tpr + tpr0) / 2.0).alias("roc_segment"))


def threshold_curve(scored: DataFrame, score_col: str = "prediction", label_col: str = "label",
                    by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 at each distinct score, taken as a threshold.

    At threshold t, true positives are label-1 rows scored at least t and false
    positives label-0 rows scored at least t. F1 is 0 when precision plus
    recall is 0. Also returns ``step`` (1 for the highest threshold), the
    running counts ``tp`` and ``fp`` and the class totals ``pos`` and ``neg``.
    Rows are counted per distinct score first; the running counts come from a
    range-sorted ranking, so many distinct scores never meet in one task.
    """
    data, keys = _keyed(scored, by)
    curve = _curve(data, score_col, label_col, keys).drop("right", "pr_segment", "roc_segment")
    return curve if by else curve.drop("__all")


def _area(scored: DataFrame, score_col: str, label_col: str, by: Sequence[str],
          segment: str) -> DataFrame:
    data, keys = _keyed(scored, by)
    area = _curve(data, score_col, label_col, keys).groupBy(*keys).agg(
        F.coalesce(F.sum(segment), F.lit(0.0)).alias("area"))
    return area if by else area.drop("__all")


def area_under_pr(scored: DataFrame, score_col: str = "prediction", label_col: str = "label",
                  by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under (recall, precision), by falling threshold, starting
    from (0, precision at the highest threshold)."""
    return _area(scored, score_col, label_col, by, "pr_segment")


def area_under_roc(scored: DataFrame, score_col: str = "prediction", label_col: str = "label",
                   by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under (false positive rate, true positive rate), from
    (0, 0) through each threshold by falling value; the lowest threshold
    reaches (1, 1)."""
    return _area(scored, score_col, label_col, by, "roc_segment")


def prediction_correctness(scored: DataFrame, prediction_col: str = "prediction",
                           label_col: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Rows with a right (1) and a wrong (0) prediction."""
    correct = (F.col(prediction_col) == F.col(label_col).cast("double")).cast("int")
    return scored.groupBy(*by, correct.alias("correct")).agg(F.count(F.lit(1)).alias("rows"))


def classification_summary(scored: DataFrame, prediction_col: str = "prediction",
                           label_col: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Per group: test rows, correct rows, precision, recall and F1 at the
    highest threshold (prediction 1 for hard predictions), and both areas.

    One per-score aggregate (which also counts right predictions) feeds one
    grouped aggregation of the curve, so the scored rows are read once.
    """
    data, keys = _keyed(scored, by)
    top = F.min_by(F.struct("precision", "recall", "f1"), F.col("step"))
    out = _curve(data, prediction_col, label_col, keys).groupBy(*keys).agg(
        F.first(F.col("pos") + F.col("neg")).alias("test_rows"),
        F.first("right").alias("correct"), top.alias("top"),
        F.coalesce(F.sum("pr_segment"), F.lit(0.0)).alias("area_under_pr"),
        F.coalesce(F.sum("roc_segment"), F.lit(0.0)).alias("area_under_roc"))
    return out.select(*by, "test_rows", "correct", "top.precision", "top.recall", "top.f1",
                      "area_under_pr", "area_under_roc")


def regression_metrics(scored: DataFrame, prediction_col: str = "prediction",
                       label_col: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """R-squared, mean absolute error and root mean squared error, one pass.

    R-squared is 1 minus the squared error over the label's total sum of
    squares (population variance times the row count); it is null when the
    label does not vary, and every metric is null without rows.
    """
    err = F.col(prediction_col).cast("double") - F.col(label_col).cast("double")
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(err)).alias("sae"),
        F.sum(err * err).alias("sse"), F.var_pop(F.col(label_col).cast("double")).alias("var"))
    return agg.select(
        *by,
        (1.0 - F.try_divide(F.col("sse"), F.col("var") * F.col("n"))).alias("r2"),
        F.try_divide(F.col("sae"), F.col("n")).alias("mae"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column.

    One aggregation for all columns; one output row per column, with min and
    max in the column's own (numeric) type.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__count").alias("count"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__stddev").alias("stddev"),
                              F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max")) for c in cols])
    return wide.select(F.inline(rows))


def silhouette(points: DataFrame, feature_cols: Sequence[str], cluster_col: str) -> float | None:
    """Mean silhouette with squared Euclidean distance; None for under two clusters.

    Uses Spark's evaluator, which computes each point's mean distance to every
    cluster from per-cluster sums instead of over all pairs, so the cost is
    linear in the points. A one-point cluster scores 0.
    """
    if points.select(cluster_col).distinct().limit(2).count() < 2:
        return None
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol="__features").transform(
        points.withColumn("__cluster", F.col(cluster_col).cast("double")))
    evaluator = ClusteringEvaluator(featuresCol="__features", predictionCol="__cluster",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(vec))


def silhouette_frame(points: DataFrame, feature_cols: Sequence[str], cluster_col: str) -> DataFrame:
    """:func:`silhouette` as a one-row DataFrame with column ``silhouette``."""
    value = silhouette(points, feature_cols, cluster_col)
    return literal_rows(points.sparkSession, [(value,)], "silhouette DOUBLE")


def cluster_sizes(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Rows per cluster."""
    return assigned.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("rows"))

"""Classifier evaluation as aggregates: confusion cells and the per-class report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "class string, precision double, recall double, f1 double, support bigint"


def confusion_cells(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """All four (label, prediction) cells of a binary classifier, 0 when empty."""
    spark = df.sparkSession
    cells = spark.createDataFrame([(lab, pred) for lab in (0, 1) for pred in (0, 1)], "label int, prediction int")
    counts = df.groupBy(F.col(label).cast("int").alias("label"),
                        F.col(prediction).cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("count"))
    return (cells.join(F.broadcast(counts), ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def classification_report(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, and accuracy.

    Any division by zero gives 0.  The accuracy row carries the share of
    correct predictions in ``f1`` and leaves precision and recall null.
    """
    def cell(lab, pred):
        return F.sum(F.when((F.col("label") == lab) & (F.col("prediction") == pred), F.col("count")).otherwise(0))

    wide = cells.agg(cell(0, 0).alias("c00"), cell(0, 1).alias("c01"), cell(1, 0).alias("c10"),
                     cell(1, 1).alias("c11"))
    c00, c01, c10, c11 = (F.col(c).cast("double") for c in ("c00", "c01", "c10", "c11"))
    total = c00 + c01 + c10 + c11

    def per_class(tp, fp, fn):
        p = _safe_div(tp, tp + fp)
        r = _safe_div(tp, tp + fn)
        return p, r, _safe_div(2 * p * r, p + r), tp + fn

    p0, r0, f0, s0 = per_class(c00, c10, c01)
    p1, r1, f1, s1 = per_class(c11, c01, c10)
    acc = _safe_div(c00 + c11, total)

    def w(a, b):
        return _safe_div(a * s0 + b * s1, total)

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("class"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
        row("accuracy", none, none, acc, total),
    )
    out = wide.select(F.inline(rows))
    return out.select(
        F.col("class").cast("string"), F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("f1").cast("double"), F.col("support").cast("bigint"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))

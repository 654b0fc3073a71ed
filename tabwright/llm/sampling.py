"""Size-limited samples of labelled texts for training the small classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.frames import column, text_or_empty

_SAMPLING_HASH_RANGE = 1 << 48


def balanced_sample(
    df: DataFrame, label_col: str, text_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct pairs of string ``label`` and untruncated ``text``, up to ``max_rows`` and ``max_bytes``.

    Both limits are split equally across labels, and rows with a null label are dropped. Sampling uses a hash of the
    text, so neither ids nor partitioning affect the sample or its order.
    """
    examples = df.select(
        column(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    examples = examples.filter("label IS NOT NULL")
    label_counts = examples.groupBy("label").count().limit(max_rows + 1).collect()
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more distinct values than a sample of {max_rows} rows can show"
        )
    if not label_counts:
        return pa.table(
            {"label": pa.array([], pa.string()), "text": pa.array([], pa.string())}
        )

    row_quota = max_rows // len(label_counts)
    byte_quota = max_bytes // len(label_counts)
    rates = F.create_map(
        *(
            F.lit(item)
            for label, n_rows in label_counts
            for item in (label, row_quota / n_rows)
        )
    )
    score = (
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    size = F.octet_length("text")
    candidates = (
        examples.filter((score < rates[F.col("label")]) & (size <= byte_quota))
        .distinct()
        .withColumn("draw", score)
    )
    running_window = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_quota = (F.count("*").over(running_window) <= row_quota) & (
        F.sum(size).over(running_window) <= byte_quota
    )
    sample = candidates.withColumn("fits", within_quota).filter("fits").toArrow()
    return sample.sort_by([("label", "ascending"), ("draw", "ascending")]).select(
        ["label", "text"]
    )

"""The first regularised boosting split that counts, found exactly over every distinct value.

Until a split counts, all rows share one margin ``m``, so with ``p = 1 / (1 + exp(-m))``
a group of rows has the gradient ``p W - Y`` and the hessian ``p (1 - p) W``, where ``W``
is its weight and ``Y`` its weighted label.  The margins of all rounds follow from the
totals alone.  Rows are reduced to ``W`` and ``Y`` for each (feature, value), a
distributed ordered prefix sum gives them left of each threshold, and every round is
tried on these sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.order import buckets_for, ordered_prefix_sums
from arrears.session import checkpoint_root

#: Gains that differ by no more than this share of the largest are equal.
TIE = 1e-9


def shared_margins(weight: float, positive: float, reg_lambda: float, eta: float, rounds: int) -> list[float]:
    """The margin that all rows share at the start of each round, as long as no split counts."""
    margins = [0.0]
    while len(margins) < rounds:
        p = 1 / (1 + math.exp(-margins[-1]))
        margins.append(margins[-1] - eta * (p * weight - positive) / (p * (1 - p) * weight + reg_lambda))
    return margins


def first_split(
    rows: DataFrame,
    feature_names: list[str],
    reg_lambda: float = 300.0,
    gamma: float = 0.2,
    min_child_weight: float = 5.0,
    eta: float = 0.1,
    rows_hint: int | None = None,
    rounds: int = 1000,
) -> DataFrame:
    """One row: round, feature, threshold, nulls_left, gain, left_weight, right_weight (or none).

    ``rows`` holds ``features`` (array<double>), ``label`` and ``weight``.
    Rounds count from 1.  Equal gains go to the earlier feature, then the
    smaller threshold, then nulls on the left.
    """
    positive = F.col("weight") * F.col("label")
    weight, positives = rows.agg(F.sum("weight"), F.sum(positive)).first()
    margins = shared_margins(weight or 0.0, positives or 0.0, reg_lambda, eta, rounds)
    long = rows.select("weight", positive.alias("positive"), F.posexplode("features").alias("fidx", "value"))
    per_value = long.groupBy("fidx", "value").agg(F.sum("weight").alias("w"), F.sum("positive").alias("y"))
    missing = F.col("value").isNull()
    totals = per_value.groupBy("fidx").agg(
        F.coalesce(F.sum(F.when(missing, F.col("w"))), F.lit(0.0)).alias("w_null"),
        F.coalesce(F.sum(F.when(missing, F.col("y"))), F.lit(0.0)).alias("y_null"),
        F.max("value").alias("top"),
    )
    known = per_value.where(F.col("value").isNotNull())
    if rows_hint is None:
        rows_hint = known.count()
    buckets = buckets_for(rows_hint, len(feature_names))
    cum = ordered_prefix_sums(known, ["fidx"], ["value"], ["w", "y"], buckets=buckets)
    # ``totals`` has one row per feature: a bounded lookup table.
    cand = cum.join(F.broadcast(totals), "fidx").where(F.col("value") < F.col("top"))
    cand = cand.withColumn("nulls_left", F.explode(F.array(F.lit(True), F.lit(False))))
    cand = cand.select(
        "fidx",
        "value",
        "nulls_left",
        (F.col("w_cum") + F.when(F.col("nulls_left"), F.col("w_null")).otherwise(0.0)).alias("w"),
        (F.col("y_cum") + F.when(F.col("nulls_left"), F.col("y_null")).otherwise(0.0)).alias("y"),
    )

    def first_that_count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each batch's splits with the largest gain in the first round in which one of them counts."""
        for batch in batches:
            w, y = batch["w"].to_numpy(), batch["y"].to_numpy()
            for i, margin in enumerate(margins):
                p = 1 / (1 + math.exp(-margin))
                G, H = p * weight - positives, p * (1 - p) * weight
                GL, HL = p * w - y, p * (1 - p) * w
                GR, HR = G - GL, H - HL
                gain = GL**2 / (HL + reg_lambda) + GR**2 / (HR + reg_lambda) - G**2 / (H + reg_lambda)
                counts = (HL >= min_child_weight) & (HR >= min_child_weight) & (gain > gamma)
                if counts.any():
                    best = counts & (gain >= gain[counts].max() * (1 - TIE))
                    found = batch.loc[best, ["fidx", "value", "nulls_left"]]
                    yield found.assign(
                        round=i + 1,
                        gain=gain[best],
                        left_weight=-eta * GL[best] / (HL[best] + reg_lambda),
                        right_weight=-eta * GR[best] / (HR[best] + reg_lambda),
                    )
                    break

    schema = "fidx int, value double, nulls_left boolean, round int, gain double, left_weight double, right_weight double"
    checkpoint_root(rows.sparkSession)
    found = cand.mapInPandas(first_that_count, schema).checkpoint()
    top = found.groupBy("round").agg(F.max("gain").alias("top")).orderBy("round").first()
    best = found.where(F.lit(False))
    if top is not None:
        best = found.where((F.col("round") == top["round"]) & (F.col("gain") >= top["top"] * (1 - TIE)))
    best = best.orderBy("fidx", "value", F.desc("nulls_left")).limit(1)
    names = F.array(*[F.lit(n) for n in feature_names])
    return best.select(
        "round",
        F.element_at(names, F.col("fidx") + 1).alias("feature"),
        F.col("value").alias("threshold"),
        "nulls_left",
        "gain",
        "left_weight",
        "right_weight",
    )

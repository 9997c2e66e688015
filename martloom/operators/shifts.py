"""Months in which a series moves to a lastingly higher or lower level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT_COST = 3.0  # times ln(n) and the variance of the series: what a further level has to save


def best_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series into runs of one level each, so that squared differences and costs of cuts are least.

    Dynamic programming over the end of the last run. Of equally good ways that with
    the fewest and then the earliest cuts is taken; sums that differ in their last
    digits only count as equal.
    """
    n, centred = len(values), values - values.mean()
    variance = float((centred**2).mean())
    if values.min() == values.max():
        return []
    cost, equal = CUT_COST * math.log(n) * variance, 1e-10 * n * variance
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best: list[tuple[float, list[int]]] = [(-cost, [])]
    for end in range(1, n + 1):
        starts = np.arange(end)
        apart = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        totals = np.array([b[0] for b in best]) + cost + np.maximum(apart, 0)
        near = np.flatnonzero(totals <= totals.min() + equal)
        cuts = min((best[s][1] + ([int(s)] if s else []) for s in near), key=lambda c: (len(c), c))
        best.append((float(totals.min()), cuts))
    return best[n][1]


def level_shifts(totals: DataFrame, key: str, month: str, total: str) -> DataFrame:
    """One row for each lasting change of level in the series of a ``key``: its first month and the means on either side.

    ``totals`` holds a row for each key and month, so a series is as long as the
    calendar. Months without total are skipped, series with a total that isn't finite
    are left out.
    """
    schema = totals.select(key, month).schema.add("level_before", "double").add("level_after", "double")

    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(month)
        values = series[total].to_numpy(float)
        cuts = best_cuts(values) if np.isfinite(values).all() else []
        levels = [part.mean() for part in np.split(values, cuts)]
        shifts = series.iloc[cuts][[key, month]]
        return shifts.assign(level_before=levels[: len(cuts)], level_after=levels[1 : len(cuts) + 1])

    known = totals.select(key, month, total).filter(F.col(total).isNotNull() & F.col(key).isNotNull() & F.col(month).isNotNull())
    return known.groupBy(key).applyInPandas(find, schema)

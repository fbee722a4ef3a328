"""Exact and approximate quantiles of a numeric column.

Spark's exact ``percentile`` keeps every distinct value of the column in one aggregation
buffer, which does not fit one task once the column has billions of distinct values.
``exact_quantiles`` instead narrows down on the wanted ranks with histograms:

1. one aggregation gives the count, minimum and maximum;
2. each pass splits the current value range of every wanted rank into ``bins`` equal
   buckets and counts rows, minimum and maximum per bucket (a grouped aggregation whose
   result has at most ``bins`` rows per range);
3. the bucket holding the rank becomes the next range, until it holds a single distinct
   value.

Every pass is a distributed aggregation and the driver never holds more than
``bins`` buckets per rank. Ranks and interpolation follow
the usual linear rule: quantile p lies at 0-based position p * (n - 1).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_V = "__v"


def _rank_targets(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def _values_at_ranks(values: DataFrame, ranks: set[int], n: int, vmin: float, vmax: float,
                     bins: int) -> dict[int, float]:
    """Exact value at each 0-based rank of the non-NULL column ``__v``."""
    found: dict[int, float] = {}
    # Each open search: rank -> (lo, hi, rows below lo, rows within [lo, hi]).
    open_ranks = {r: (vmin, vmax, 0, n) for r in ranks}
    while open_ranks:
        found.update({r: lo for r, (lo, hi, _, _) in open_ranks.items() if lo == hi})
        open_ranks = {r: s for r, s in open_ranks.items() if s[0] != s[1]}
        if not open_ranks:
            break
        ranges = sorted({(s[0], s[1]) for s in open_ranks.values()})
        hist = _histograms(values, ranges, bins)
        next_open = {}
        for r, (lo, hi, below, _count) in open_ranks.items():
            buckets = hist[(lo, hi)]
            seen = below
            for _bucket, cnt, bmin, bmax in buckets:
                if r < seen + cnt:
                    next_open[r] = (bmin, bmax, seen, cnt)
                    break
                seen += cnt
        open_ranks = next_open
    return found


def _histograms(values: DataFrame, ranges: list[tuple[float, float]], bins: int):
    """Per range: ordered (bucket, count, min, max) over rows with lo <= v <= hi."""
    v = F.col(_V)
    if len(ranges) == 1:
        (lo, hi), = ranges
        tagged = values.where((v >= lo) & (v <= hi)).select(
            v, F.lit(0).alias("rid"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"))
    else:
        range_structs = F.array(*[
            F.struct(F.lit(i).alias("rid"), F.lit(lo).cast("double").alias("lo"),
                     F.lit(hi).cast("double").alias("hi"))
            for i, (lo, hi) in enumerate(ranges)
        ])
        tagged = (values
                  .select(v, F.explode(F.filter(range_structs, lambda r: (v >= r["lo"]) & (v <= r["hi"])))
                          .alias("r"))
                  .select(v, "r.rid", "r.lo", "r.hi"))
    # Halves, since the width of a range can exceed the largest double.
    raw_bucket = F.floor((v / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2) * bins)
    bucket = F.least(F.greatest(F.coalesce(raw_bucket, F.lit(0)), F.lit(0)), F.lit(bins - 1))
    rows = (tagged.groupBy("rid", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min(v).alias("bmin"), F.max(v).alias("bmax"))
            .collect())
    out = {rng: [] for rng in ranges}
    for row in sorted(rows, key=lambda x: (x["rid"], x["bucket"])):
        out[ranges[row["rid"]]].append((row["bucket"], row["cnt"], row["bmin"], row["bmax"]))
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], bins: int = 4096,
                    cache: bool = True) -> tuple[list[float | None], int]:
    """Exact linearly interpolated quantiles of the values of ``column``, without NULL and NaN.

    Returns the quantiles (all None when there is no value) and the number of values.
    Runs a few small Spark jobs. With ``cache`` the column is cached for their duration
    only; pass ``cache=False`` when ``df`` is a stored table, whose one-column scan is
    already cheap.
    """
    values = df.select(F.col(column).cast("double").alias(_V)).where(F.col(_V).isNotNull() & ~F.isnan(_V))
    if cache:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        finite = F.when(F.abs(_V) < float("inf"), F.col(_V))
        stats = values.agg(F.count(F.lit(1)).alias("n"), F.min(finite).alias("lo"), F.max(finite).alias("hi"),
                           F.count_if(F.col(_V) == -float("inf")).alias("below"),
                           F.count_if(F.col(_V) == float("inf")).alias("above")).first()
        n = int(stats["n"])
        if n == 0:
            return [None for _ in probs], 0
        targets = _rank_targets(n, probs)
        ranks = {t[0] for t in targets} | {t[1] for t in targets}
        # Infinite values take the ranks at both ends; the search is among the others.
        below, top = stats["below"], n - stats["above"]
        at = {r: -math.inf if r < below else math.inf for r in ranks if not below <= r < top}
        inner = {r - below for r in ranks - at.keys()}
        if inner:
            found = _values_at_ranks(values, inner, top - below, float(stats["lo"]), float(stats["hi"]), bins)
            at |= {r + below: value for r, value in found.items()}
    finally:
        if cache:
            values.unpersist()
    result = []
    for lo, hi, frac in targets:
        a, b = at[lo], at[hi]
        result.append(a + (b - a) * frac if frac and a != b else a)
    return result, n


def exact_cuts(df: DataFrame, column: str, parts: int, bins: int = 4096) -> list[float]:
    """Exact values that cut the finite values of ``column`` into ``parts``: a value above cut
    number s (from 1) has at least s / parts of all values below it, others have fewer."""
    values = df.select(F.col(column).cast("double").alias(_V)).where(F.col(_V).isNotNull())
    n, lo, hi = values.agg(F.count(F.lit(1)), F.min(_V), F.max(_V)).first()
    if n == 0:
        return []
    ranks = [-(-s * n // parts) - 1 for s in range(1, parts)]
    found = _values_at_ranks(values, set(ranks), n, lo, hi, bins)
    return [found[r] for r in ranks]


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median: the middle value, or the mean of the two middle values."""
    (m,), _ = exact_quantiles(df, column, [0.5])
    return m


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row: ``percentile_approx`` of each probability (rank error about n / accuracy)
    and the exact number of non-NULL values, in a single aggregation."""
    c = F.col(column).cast("double")
    return df.agg(F.percentile_approx(c, list(probs), accuracy).alias("q"),
                  F.count(c).alias("n_values"))

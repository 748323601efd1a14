"""Correlation and least-squares summaries from JVM aggregates.

``regr_*`` aggregates use only rows where both sides are non-null and merge
partial states, so a correlation over any number of rows is one partial
aggregation plus a tiny final merge. Division is null-safe: a constant side
gives a null ``r`` instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.numeric import clamp, safe_div

#: Normal quantile of a two-sided 95% interval.
Z_95 = 1.959964


def pearson_parts(y: str, x: str, prefix: str = "") -> list[Column]:
    """Aggregates ``n``, ``sxx``, ``syy``, ``sxy``, ``mx``, ``my``, ``x_min``,
    ``x_max`` over complete pairs."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    both = yc.isNotNull() & xc.isNotNull()
    return [
        F.regr_count(yc, xc).alias(prefix + "n"),
        F.regr_sxx(yc, xc).alias(prefix + "sxx"),
        F.regr_syy(yc, xc).alias(prefix + "syy"),
        F.regr_sxy(yc, xc).alias(prefix + "sxy"),
        F.regr_avgx(yc, xc).alias(prefix + "mx"),
        F.regr_avgy(yc, xc).alias(prefix + "my"),
        F.min(F.when(both, xc)).alias(prefix + "x_min"),
        F.max(F.when(both, xc)).alias(prefix + "x_max"),
    ]


def pearson_r(prefix: str = "") -> Column:
    """Pearson r from :func:`pearson_parts`; null when ``n < 2`` or constant."""
    n, sxx, syy, sxy = (F.col(prefix + c) for c in ("n", "sxx", "syy", "sxy"))
    r = safe_div(sxy, F.sqrt(sxx * syy))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), clamp(r, -1.0, 1.0))


def pearson(y: str, x: str) -> Column:
    """Single aggregate expression for Pearson r over complete pairs."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    n, sxx, syy, sxy = (F.regr_count(yc, xc), F.regr_sxx(yc, xc),
                        F.regr_syy(yc, xc), F.regr_sxy(yc, xc))
    r = safe_div(sxy, F.sqrt(sxx * syy))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), clamp(r, -1.0, 1.0))


def correlation_test(prefix: str = "") -> dict[str, Column]:
    """Pearson's r with its test, from :func:`pearson_parts`: ``t`` on ``df``
    degrees of freedom and the 95% interval by Fisher's z transform. A value
    that too few pairs or a constant side leave undefined is null."""
    n, r = F.col(prefix + "n"), pearson_r(prefix)
    half = F.when(n >= 4, safe_div(F.lit(Z_95), F.sqrt(n - 3.0)))
    return {"n": n.cast("long"), "r": r,
            "t": F.when(n >= 3, r * F.sqrt(safe_div(n - 2.0, 1.0 - r * r))),
            "df": F.when((n >= 3) & r.isNotNull(), (n - 2).cast("long")),
            "lower": F.tanh(F.atanh(r) - half), "upper": F.tanh(F.atanh(r) + half)}


def ols_columns(prefix: str = "") -> dict[str, Column]:
    """Slope, intercept, r2, residual standard error and slope standard error
    from :func:`pearson_parts`."""
    n, sxx, syy, sxy, mx, my = (F.col(prefix + c) for c in ("n", "sxx", "syy", "sxy", "mx", "my"))
    slope = F.when((n >= 2) & (sxx > 0), safe_div(sxy, sxx))
    intercept = my - slope * mx
    r = pearson_r(prefix)
    sse = clamp(syy - slope * sxy, 0.0, float("inf"))
    resid_se = F.when(n > 2, F.sqrt(safe_div(sse, n - 2)))
    slope_se = F.when(n > 2, F.sqrt(safe_div(safe_div(sse, n - 2), sxx)))
    return {"slope": slope, "intercept": intercept, "r": r, "r2": r * r,
            "resid_se": resid_se, "slope_se": slope_se}


def exact_median(df, by: list[str], value: str, name: str = "median"):
    """Interpolated median of ``value`` per group, exact, with no group held by
    one task.

    Rows are reduced to (group, value, count) with map-side combining, then
    range-partitioned on (group, value): a large group (for example the
    citywide group, which holds every row) spans many range partitions. Each
    partition's counts per group are small per-partition totals; their
    running sums give every row its global position within its group, and the
    one or two middle values are picked from those positions. The sorted
    counts are checkpointed so that both uses see the same partitioning. A
    null in a ``by`` column is a group of its own.
    """
    from pyspark.sql import Window

    from blotter.session import scratch_dir

    scratch_dir(df.sparkSession)
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
    ranged = (counts.repartitionByRange(*[F.col(c) for c in by], F.col(value))
                    .sortWithinPartitions(*by, value)
                    .withColumn("_p", F.spark_partition_id())
                    .checkpoint(eager=True))
    # Running count inside each (partition, group) slice: bounded by the
    # partition's size, not the group's.
    local = Window.partitionBy("_p", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local", F.sum("_c").over(local))
    slices = ranged.groupBy("_p", *by).agg(F.sum("_c").alias("_slice"))
    # One row per (partition, group) slice: tiny, so ordering slices of a
    # group is cheap even for the largest group.
    before = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("_offset", F.coalesce(F.sum("_slice").over(before), F.lit(0)))
                    .withColumn("_n", F.sum("_slice").over(Window.partitionBy(*by))))
    slices = slices.select(F.col("_p").alias("_sp"), *[F.col(c).alias(f"_s_{c}") for c in by], "_offset", "_n")
    same = F.col("_p") == F.col("_sp")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    pos = ranged.join(slices, same, "inner").withColumn("_cum", F.col("_offset") + F.col("_local"))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col("_c")
    hit1 = (prev < k1) & (k1 <= F.col("_cum"))
    hit2 = (prev < k2) & (k2 <= F.col("_cum"))
    return (pos.filter(hit1 | hit2)
               .groupBy(*by)
               .agg(F.max(F.when(hit1, F.col(value))).alias("_v1"),
                    F.max(F.when(hit2, F.col(value))).alias("_v2"))
               .select(*by, ((F.col("_v1") + F.col("_v2")) / 2.0).alias(name)))

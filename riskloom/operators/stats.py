"""Distributed statistics that need a global order: exact percentiles, AUC, KS distance.

None of these gathers a group's values into one task. Values are first counted per distinct value
(a partial aggregate, so a value repeated a billion times is one row), then placed in coarse ordered
buckets whose counts give rank offsets; exact ranks are resolved inside a single bucket. The bucket
edges, one short list per group, are broadcast: joined by a shuffle on the group, a group's values would meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str] | None = None, resolution: int = 128) -> DataFrame:
    """Percentiles with linear interpolation between order statistics, per group of ``keys``.

    Returns one row per group with non-NULL values: ``keys`` + one column per probability.
    """
    keys = list(keys)
    names = list(names or [f"p{i}" for i in range(len(probs))])
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    splits = [i / resolution for i in range(1, resolution)]
    edges = v.groupBy(*keys).agg(
        F.percentile_approx("_v", splits, 2 * resolution).alias("_edges"),
        F.count(F.lit(1)).alias("_n"))
    # Bucket of a distinct value = number of distinct edges strictly below it.
    edges = edges.withColumn("_edges", F.array_distinct("_edges"))
    cb = counts.join(F.broadcast(edges), keys, "inner").withColumn(
        "_bucket", F.size(F.filter("_edges", lambda e: e < F.col("_v"))))
    per_bucket = cb.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.withColumn(
        "_before", F.coalesce(F.sum("_bc").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Target ranks (0-based): floor and ceil of (n - 1) p.
    targets = per_bucket.select(*keys, "_bucket", "_bc", "_before", "_n").withColumn(
        "_p", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                                  for i, p in enumerate(probs)])))
    pos = (F.col("_n") - 1) * F.col("_p.p")
    targets = targets.withColumn("_rank", F.explode(F.array_distinct(F.array(
        F.floor(pos).cast("bigint"), F.ceil(pos).cast("bigint")))))
    targets = targets.filter((F.col("_rank") >= F.col("_before")) &
                             (F.col("_rank") < F.col("_before") + F.col("_bc")))
    wv = Window.partitionBy(*keys, "_bucket").orderBy("_v")
    ranked = cb.withColumn("_cum", F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    j = ranked.join(targets.select(*keys, "_bucket", "_before", "_rank", "_p"),
                    [*keys, "_bucket"], "inner")
    j = j.filter((F.col("_before") + F.col("_cum") - F.col("_c") <= F.col("_rank")) &
                 (F.col("_rank") < F.col("_before") + F.col("_cum")))
    at = j.select(*keys, F.col("_p.i").alias("_i"), F.col("_p.p").alias("_pp"), "_n", "_rank", "_v")
    lohi = at.groupBy(*keys, "_i", "_pp", "_n").agg(
        F.min_by("_v", "_rank").alias("_lo"), F.max_by("_v", "_rank").alias("_hi"))
    frac = (F.col("_n") - 1) * F.col("_pp") - F.floor((F.col("_n") - 1) * F.col("_pp"))
    lohi = lohi.withColumn("_q", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac)
    out = lohi.groupBy(*keys).pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
    return out.select(*keys, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def auc_by_group(df: DataFrame, keys: Sequence[str], score: str, label: str,
                 resolution: int = 128) -> DataFrame:
    """Exact ROC AUC (Mann–Whitney, ties count half) per group, via counts per distinct score.

    Negatives below each score are bucket offsets plus a running sum inside the score's bucket, so
    a group with many distinct scores is never ordered in one task.
    Returns keys + positives, negatives, auc (NULL when a class is missing).
    """
    keys = list(keys)
    s = df.select(*keys, F.col(score).cast("double").alias("_s"), F.col(label).alias("_y")) \
        .filter(F.col("_s").isNotNull())
    per = s.groupBy(*keys, "_s").agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                                     F.count_if(F.col("_y") == 0).alias("_neg"))
    splits = [i / resolution for i in range(1, resolution)]
    edges = per.groupBy(*keys).agg(F.array_distinct(F.percentile_approx("_s", splits, 2 * resolution)).alias("_e"))
    per = per.join(F.broadcast(edges), keys).withColumn("_bucket", F.size(F.filter("_e", lambda e: e < F.col("_s"))))
    totals = per.groupBy(*keys, "_bucket").agg(F.sum("_neg").alias("_bn"))
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", F.coalesce(F.sum("_bn").over(wk), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per = per.join(totals, [*keys, "_bucket"]).withColumn(
        "_neg_below", F.col("_off") + F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    agg = per.groupBy(*keys).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"))
    return agg.withColumn("auc", F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                        F.col("_u") / (F.col("positives") * F.col("negatives")))
                          .cast("double")).drop("_u")


def ks_distance(df: DataFrame, keys: Sequence[str], value: str, sample: str,
                resolution: int = 128) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov statistic per group; ``sample`` is 0 (baseline) or 1 (current).

    Cumulative counts over distinct values are bucket offsets (from per-bucket totals) plus running
    sums inside a bucket, so no group's distinct values are ordered in one task.
    Returns keys + n1, n2, ks_stat.
    """
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("_v"), F.col(sample).alias("_g")) \
        .filter(F.col("_v").isNotNull())
    per = v.groupBy(*keys, "_v").agg(F.count_if(F.col("_g") == 0).alias("_a"),
                                     F.count_if(F.col("_g") == 1).alias("_b"))
    splits = [i / resolution for i in range(1, resolution)]
    edges = per.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx("_v", splits, 2 * resolution)).alias("_e"),
        F.sum("_a").alias("n1"), F.sum("_b").alias("n2"))
    per = per.join(F.broadcast(edges), keys).withColumn("_bucket", F.size(F.filter("_e", lambda e: e < F.col("_v"))))
    totals = per.groupBy(*keys, "_bucket").agg(F.sum("_a").alias("_ta"), F.sum("_b").alias("_tb"))
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", F.coalesce(F.sum("_ta").over(wk), F.lit(0)).alias("_oa"),
                           F.coalesce(F.sum("_tb").over(wk), F.lit(0)).alias("_ob"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.join(totals, [*keys, "_bucket"]).select(
        *keys, "n1", "n2", (F.col("_oa") + F.sum("_a").over(w)).alias("_ca"),
        (F.col("_ob") + F.sum("_b").over(w)).alias("_cb"))
    gap = F.abs(F.try_divide(F.col("_ca"), F.col("n1")) - F.try_divide(F.col("_cb"), F.col("n2")))
    return cum.groupBy(*keys, "n1", "n2").agg(F.max(gap).alias("ks_stat"))


def unpivot_columns(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                    name: str = "feature", value: str = "value") -> DataFrame:
    """Long form of ``value_cols`` as doubles (one row per input row and column)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("double").alias("v"))
                                for c in value_cols]))
    return df.select(*id_cols, pairs.alias("_kv")).select(
        *id_cols, F.col("_kv.n").alias(name), F.col("_kv.v").alias(value))


def stack_row(row_df: DataFrame, names: Sequence[str], fields: dict[str, str],
              name_col: str = "feature") -> DataFrame:
    """Turn one wide row of ``<name>__<field>`` columns into one row per name."""
    structs = []
    for n in names:
        structs.append(F.struct(F.lit(n).alias(name_col),
                                *[F.col(f"{n}__{f}").cast(t).alias(f) for f, t in fields.items()]))
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def rank_threshold(df: DataFrame, keys: Sequence[str], value: str, rank_col: str,
                   resolution: int = 128) -> DataFrame:
    """Per group, the value at 1-based position ``rank_col`` in ascending order of ``value``.

    ``df`` holds one row per item with distinct values inside a group and the wanted rank repeated
    on every row. Coarse buckets from approximate quantiles give each bucket's count offset; the
    exact position is resolved inside the one bucket that holds it. Returns keys + ``threshold``
    (NULL when the rank is 0).
    """
    keys = list(keys)
    v = df.select(*keys, F.col(value).alias("_v"), F.col(rank_col).alias("_k"))
    splits = [i / resolution for i in range(1, resolution)]
    edges = v.groupBy(*keys).agg(F.array_distinct(F.percentile_approx("_v", splits, 2 * resolution)).alias("_e"))
    b = v.join(F.broadcast(edges), keys).withColumn("_bucket", F.size(F.filter("_e", lambda e: e < F.col("_v"))))
    per = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bc"), F.first("_k").alias("_k"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    per = per.withColumn("_before", F.coalesce(F.sum("_bc").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
    target = per.filter((F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_before") + F.col("_bc")))
    inside = b.join(F.broadcast(target.select(*keys, "_bucket", "_before")), [*keys, "_bucket"])
    wv = Window.partitionBy(*keys, "_bucket").orderBy("_v")
    inside = inside.withColumn("_pos", F.col("_before") + F.row_number().over(wv))
    return inside.filter(F.col("_pos") == F.col("_k")).select(*keys, F.col("_v").alias("threshold"))


def kth_smallest(df: DataFrame, value: str, k: Column, resolution: int = 128) -> Column:
    """Scalar subquery: the ``k``-th smallest (1-based) of distinct ``value``s over the whole frame.

    The same bucketing as ``rank_threshold`` without a group key: approximate quantiles pick a
    bucket boundary list, bucket counts give offsets, and the exact position is read inside the one
    bucket that holds it (a bucket holds about 1/resolution of the values).
    """
    v = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    splits = [i / resolution for i in range(1, resolution)]
    edges = v.agg(F.array_distinct(F.percentile_approx("_v", splits, 2 * resolution))).scalar()
    # Bucket = number of boundaries below the value: its position in the sorted union, minus one.
    # (Plain array functions: a scalar subquery may not appear inside a lambda.)
    b = v.withColumn("_bucket", (F.array_position(F.sort_array(F.array_union(edges, F.array(F.col("_v")))),
                                                  F.col("_v")) - 1).cast("int"))
    per = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    # One row per bucket (at most ``resolution`` rows): an ordered window over them is tiny.
    per = per.withColumn("_before", F.coalesce(
        F.sum("_bc").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    target = per.filter((k > F.col("_before")) & (k <= F.col("_before") + F.col("_bc")))
    tb = target.select("_bucket").scalar()
    before = target.select("_before").scalar()
    inside = b.filter(F.col("_bucket") == tb).withColumn(
        "_pos", before + F.row_number().over(Window.orderBy("_v")))
    return inside.filter(F.col("_pos") == k).select("_v").scalar()

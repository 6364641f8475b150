"""Data-quality expectations compiled into one aggregate per table.

An expectation suite is a list of ``Expectation`` objects. ``run_expectations`` evaluates the whole
suite in a single ``agg`` over the table (one pass, partial aggregation on every task) and turns the
one-row result into one row per expectation. A referenced column that is missing fails its
expectation instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import TRANSACTION_COLUMNS

PAYMENT_METHODS = ("credit_card", "debit_card", "wallet", "bank_transfer", "cod")


@dataclass(frozen=True)
class Expectation:
    """``kind`` is one of required_columns, not_null, unique, between, in_set, row_count,
    mean_between, min_rows."""
    name: str
    kind: str
    column: str | None = None
    lo: float | None = None
    hi: float | None = None
    values: tuple = ()
    mostly: float = 1.0
    critical: bool = False
    columns: tuple = field(default_factory=tuple)


def bronze_suite() -> list[Expectation]:
    return [
        Expectation("required_columns", "required_columns", columns=TRANSACTION_COLUMNS, critical=True),
        Expectation("id_not_null", "not_null", "transaction_id", critical=True),
        Expectation("id_unique", "unique", "transaction_id"),
        Expectation("amount_between", "between", "transaction_amount", lo=0, hi=1_000_000),
        Expectation("payment_in_set", "in_set", "payment_method", values=PAYMENT_METHODS),
        Expectation("row_count", "row_count", lo=1, hi=10**10, critical=True),
        Expectation("amount_mean", "mean_between", "transaction_amount", lo=1, hi=10_000),
    ]


def silver_suite() -> list[Expectation]:
    return [Expectation(e.name, e.kind, e.column, e.lo, e.hi, e.values, e.mostly,
                        True if e.name == "id_unique" else e.critical, e.columns)
            for e in bronze_suite()]


def gold_suite() -> list[Expectation]:
    return silver_suite() + [
        Expectation("label_in_set", "in_set", "final_label", values=(0, 1), critical=True),
        Expectation("min_rows", "min_rows", lo=10, critical=True),
    ]


def _aggregates(e: Expectation, present: set[str]) -> tuple[list[Column], callable]:
    """Aggregate columns for one expectation and a function (row -> (success, observed))."""
    p = e.name
    if e.kind == "required_columns":
        missing = [c for c in e.columns if c not in present]
        return [], lambda r: (len(missing) == 0, float(len(missing)))
    if e.kind in ("row_count", "min_rows"):
        return [F.count(F.lit(1)).alias(f"{p}__n")], None
    if e.column not in present:
        return [], lambda r: (False, None)
    c = F.col(e.column)
    if e.kind == "not_null":
        return [F.count(c).alias(f"{p}__ok"), F.count(F.lit(1)).alias(f"{p}__n")], None
    if e.kind == "unique":
        return [F.count(F.lit(1)).alias(f"{p}__n"), F.countDistinct(F.struct(c)).alias(f"{p}__d")], None
    if e.kind == "between":
        cond = F.lit(True)
        if e.lo is not None:
            cond = cond & (c >= e.lo)
        if e.hi is not None:
            cond = cond & (c <= e.hi)
        return [F.count_if(c.isNotNull() & ~cond).alias(f"{p}__bad"),
                F.count(c).alias(f"{p}__n")], None
    if e.kind == "in_set":
        return [F.count_if(~F.coalesce(c.isin(list(e.values)), F.lit(False))).alias(f"{p}__bad")], None
    if e.kind == "mean_between":
        return [F.avg(c).alias(f"{p}__mean")], None
    return [], lambda r: (True, None)


def _evaluate(e: Expectation, row: dict) -> tuple[bool, float | None]:
    p = e.name
    if e.kind == "row_count":
        n = row[f"{p}__n"]
        return (e.lo is None or n >= e.lo) and (e.hi is None or n <= e.hi), float(n)
    if e.kind == "min_rows":
        n = row[f"{p}__n"]
        return n >= e.lo, float(n)
    if e.kind == "not_null":
        ok, n = row[f"{p}__ok"], row[f"{p}__n"]
        share = 1.0 if n == 0 else ok / n
        return share >= e.mostly, float(n - ok)
    if e.kind == "unique":
        bad = row[f"{p}__n"] - row[f"{p}__d"]
        return bad == 0, float(bad)
    if e.kind == "between":
        bad, n = row[f"{p}__bad"], row[f"{p}__n"]
        share = 1.0 if n == 0 else (n - bad) / n
        return share >= e.mostly, float(bad)
    if e.kind == "in_set":
        bad = row[f"{p}__bad"]
        return bad == 0, float(bad)
    if e.kind == "mean_between":
        m = row[f"{p}__mean"]
        ok = m is not None and (e.lo is None or m >= e.lo) and (e.hi is None or m <= e.hi)
        return ok, m
    return True, None


def run_expectations(df: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """One row per expectation: name, success, observed, critical — from one pass over ``df``.

    The single aggregate row (a handful of numbers) is the only thing brought to the driver.
    """
    present = set(df.columns)
    aggs, fixed = [], {}
    for e in suite:
        cols, fn = _aggregates(e, present)
        aggs += cols
        if fn is not None:
            fixed[e.name] = fn
    row = df.agg(*aggs).first().asDict() if aggs else {}
    rows = []
    for e in suite:
        success, observed = fixed[e.name](row) if e.name in fixed else _evaluate(e, row)
        rows.append((e.name, bool(success), None if observed is None else float(observed), e.critical))
    spark = df.sparkSession
    return spark.createDataFrame(rows, "name string, success boolean, observed double, critical boolean")


def suite_summary(results: DataFrame, layer: str, with_share: bool = False) -> DataFrame:
    """checks, failed and passed (no critical failure) of one suite run; optionally the success
    share (the stored form of a suite result)."""
    out = results.agg(
        F.count(F.lit(1)).cast("int").alias("checks"),
        F.count_if(~F.col("success")).cast("int").alias("failed"),
        (F.count_if(~F.col("success") & F.col("critical")) == 0).alias("passed"),
        F.avg(F.col("success").cast("double")).alias("success_share")
    ).select(F.lit(layer).alias("layer"), "checks", "failed", "passed", "success_share")
    return out if with_share else out.drop("success_share")


def quality_gate(results: dict[str, DataFrame]) -> DataFrame:
    """Per-layer summaries plus an ``all`` row that passes only when every layer passes."""
    parts = [suite_summary(r, name) for name, r in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.sum("checks").cast("int").alias("checks"), F.sum("failed").cast("int").alias("failed"),
                    F.bool_and("passed").alias("passed")).select(F.lit("all").alias("layer"), "*")
    return out.unionByName(total)


def quality_monitor(df: DataFrame, amount: str = "transaction_amount", max_null_share: float = 0.05,
                    max_duplicate_share: float = 0.01) -> DataFrame:
    """High NULL share in any column, whole-row duplicates, negative amounts — one pass plus a distinct."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.greatest(*[F.count_if(F.col(c).isNull()) for c in cols]).alias("max_nulls"),
                 F.count_if(F.col(amount) < 0).alias("negative"))
    # Distinct whole rows: a shuffle-based distinct, referenced as a scalar subquery.
    j = agg.withColumn("d", df.distinct().agg(F.count(F.lit(1))).scalar())
    share_null = F.when(F.col("n") > 0, F.col("max_nulls") / F.col("n")).otherwise(F.lit(0.0))
    share_dup = F.when(F.col("n") > 0, (F.col("n") - F.col("d")) / F.col("n")).otherwise(F.lit(0.0))
    checks = F.array(
        F.struct(F.lit("null_share").alias("check"), share_null.cast("double").alias("observed"),
                 (share_null > max_null_share).alias("failed")),
        F.struct(F.lit("duplicate_rows").alias("check"), share_dup.cast("double").alias("observed"),
                 (share_dup > max_duplicate_share).alias("failed")),
        F.struct(F.lit("negative_amount").alias("check"), F.col("negative").cast("double").alias("observed"),
                 (F.col("negative") > 0).alias("failed")))
    return j.select(F.explode(checks).alias("c")).select("c.*")

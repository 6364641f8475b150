"""Model monitoring over the prediction log: outcomes, evaluation, rolling metrics, degradation,
serving health, experiments and shadow deployments.

Metrics come from confusion counts aggregated per group (partial aggregation, tiny results); AUC
uses per-score counts (``stats.auc_by_group``), so no group's predictions are gathered in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from riskloom.operators import stats

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _div(a: Column, b: Column) -> Column:
    """a / b, 0.0 when b is 0."""
    return F.when(b != 0, a / b).otherwise(F.lit(0.0)).cast("double")


def confusion_metrics(df: DataFrame, keys: Sequence[str], label: str = "actual_label",
                      prediction: str = "fraud_prediction") -> DataFrame:
    """rows, positives, negatives, tp/fp/tn/fn, accuracy, precision, recall, f1 per group."""
    y, p = F.col(label), F.col(prediction)
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    return g.withColumns({
        "accuracy": _div(tp + tn, F.col("rows")),
        "precision": precision,
        "recall": recall,
    }).withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def labelled_ok(log: DataFrame) -> DataFrame:
    return log.filter((F.col("status") == "ok") & F.col("actual_label").isNotNull()
                      & F.col("fraud_probability").isNotNull())


def batch_evaluation(log: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per stage and version: confusion counts, metrics, exact AUC (0.0 with one class), latency."""
    rows = labelled_ok(log)
    keys = ["model_stage", "model_version"]
    m = confusion_metrics(rows, keys)
    lat = rows.groupBy(*keys).agg(F.avg("total_latency_ms").alias("mean_latency_ms"))
    auc = stats.auc_by_group(rows, keys, "fraud_probability", "actual_label").select(
        *keys, F.coalesce("auc", F.lit(0.0)).alias("roc_auc"))
    out = m.join(auc, keys).join(lat, keys).filter(F.col("rows") >= min_rows)
    return out.select(*keys, "rows", "positives", "negatives", "tp", "fp", "tn", "fn", "accuracy",
                      "precision", "recall", "f1", "roc_auc", "mean_latency_ms")


def rolling_performance(log: DataFrame, as_of: dt.datetime, windows: Sequence[int] = (1, 24, 168),
                        min_rows: int = 50) -> DataFrame:
    """Metrics per stage over the last 1, 24 and 168 hours before ``as_of`` (inclusive end)."""
    rows = labelled_ok(log)
    stages = rows.select("model_stage").distinct()
    t = F.lit(as_of).cast("timestamp")
    age = F.unix_micros(t) - F.unix_micros(F.col("request_timestamp"))
    hs = F.array(*[F.lit(int(h)) for h in windows])
    ex = rows.filter((age >= 0) & (age < max(windows) * HOUR_US)).withColumn(
        "window_hours", F.explode(F.filter(hs, lambda h: age < h * F.lit(HOUR_US))))
    keys = ["model_stage", "window_hours"]
    m = confusion_metrics(ex, keys)
    auc = stats.auc_by_group(ex, keys, "fraud_probability", "actual_label").select(*keys, F.col("auc").alias("roc_auc"))
    grid = stages.select("model_stage", F.explode(hs).alias("window_hours"))
    j = grid.join(m.join(auc, keys), keys, "left")
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return j.select(
        "model_stage", "window_hours", n.alias("rows"), "accuracy", "precision", "recall", "f1",
        "roc_auc",
        F.when(n < min_rows, "insufficient_data").otherwise("ok").alias("status"),
        F.when(n >= min_rows, F.when(F.col("f1") < 0.7, "f1_low").when(F.col("accuracy") < 0.8, "accuracy_low"))
        .alias("alert"))


def performance_degradation(log: DataFrame, as_of: dt.datetime, baseline_days: int = 30,
                            threshold: float = 0.10) -> DataFrame:
    """Latest 24 h F1/accuracy against the mean of 168 h metrics at the midnights before ``as_of``."""
    rows = labelled_ok(log)
    current = rolling_performance(log, as_of, (24,)).select(
        "model_stage", F.col("f1").alias("current_f1"), F.col("accuracy").alias("current_accuracy"))
    # Each row counts toward the 168 h metrics of the 7 midnights in [ts, ts + 168 h).
    us = F.unix_micros(F.col("request_timestamp"))
    first_midnight = F.floor((us + F.lit(DAY_US - 1)) / F.lit(DAY_US)).cast("bigint")
    ex = rows.withColumn("_m", F.explode(F.sequence(first_midnight, first_midnight + 6)))
    # History spans the midnights from the first request day to the day after the last one.
    lo = rows.agg(F.floor(F.min(us) / DAY_US)).scalar()
    hi = rows.agg(F.floor(F.max(us) / DAY_US) + 1).scalar()
    asof_day = int((as_of - dt.datetime(1970, 1, 1)).total_seconds() // 86400)
    ex = ex.filter((F.col("_m") >= F.lit(asof_day - baseline_days)) & (F.col("_m") < F.lit(asof_day))
                   & (F.col("_m") >= lo) & (F.col("_m") <= hi))
    hist = confusion_metrics(ex, ["model_stage", "_m"])
    base = hist.groupBy("model_stage").agg(F.avg("f1").alias("baseline_f1"),
                                           F.avg("accuracy").alias("baseline_accuracy"))
    stages = rows.select("model_stage").distinct()
    j = stages.join(current, "model_stage", "left").join(base, "model_stage", "left")

    def drop(b, c):
        return F.when(F.col(b).isNotNull() & (F.col(b) != 0), (F.col(b) - F.col(c)) / F.col(b))
    j = j.withColumns({"f1_drop": drop("baseline_f1", "current_f1"),
                       "accuracy_drop": drop("baseline_accuracy", "current_accuracy")})
    return j.select("model_stage", "current_f1", "baseline_f1", "f1_drop", "current_accuracy",
                    "baseline_accuracy", "accuracy_drop",
                    (F.coalesce(F.col("f1_drop") > threshold, F.lit(False)) |
                     F.coalesce(F.col("accuracy_drop") > threshold, F.lit(False))).alias("degraded"))


def join_outcomes(log: DataFrame, outcomes: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Latest outcome reported within the prediction lifetime, per prediction row."""
    p = log.select("result_id", "transaction_id", "model_stage", "request_timestamp")
    o = outcomes.select("transaction_id", "outcome_label", "reported_at")
    lifetime = F.make_dt_interval(days=F.lit(horizon_days))
    j = p.join(o, (p.transaction_id == o.transaction_id) & (o.reported_at >= p.request_timestamp)
               & (o.reported_at <= p.request_timestamp + lifetime), "left")
    best = j.groupBy("result_id").agg(
        F.max_by(F.struct(o.outcome_label.alias("outcome_label"), o.reported_at.alias("outcome_at")),
                 F.struct(o.reported_at, o.outcome_label)).alias("o"))
    return p.join(best, "result_id", "left").select(
        "result_id", "transaction_id", "model_stage", F.col("o.outcome_label").alias("outcome_label"),
        F.col("o.outcome_at").alias("outcome_at"), F.col("o.outcome_label").isNotNull().alias("labelled"))


def outcome_rate(joined: DataFrame) -> DataFrame:
    """Share of each stage's predictions that have an outcome, from ``join_outcomes`` rows."""
    return joined.groupBy("model_stage").agg(F.count(F.lit(1)).alias("predictions"), F.count_if("labelled").alias("labelled"),
                                             F.avg(F.col("labelled").cast("int")).alias("outcome_rate"))


def threshold_report(predictions: DataFrame, steps: int = 100) -> DataFrame:
    """Errors and money at stake for every cut-off k / ``steps`` of each model stage.

    ``predictions`` has model_stage, fraud_probability, label (1 is fraud) and amount. The rows are
    counted once, by the highest cut-off that still flags them; running sums give the rest.
    """
    score = F.col("fraud_probability")
    near = F.floor(score * steps)   # off by one where the product is rounded
    top = F.when(near / steps > score, near - 1).when((near + 1) / steps <= score, near + 1).otherwise(near)
    fraud = F.coalesce(F.col("label") == 1, F.lit(False))
    money = F.col("amount").cast("decimal(38,9)")
    counted = predictions.groupBy("model_stage", F.greatest(F.lit(-1), F.least(F.lit(steps), top)).cast("int").alias("step")).agg(
        F.count_if(fraud).alias("frauds"), F.count_if(~fraud).alias("others"),
        F.sum(F.when(fraud, money)).alias("fraud_amount"), F.sum(F.when(~fraud, money)).alias("other_amount"))
    grid = counted.select("model_stage").distinct().select("model_stage", F.explode(F.sequence(F.lit(-1), F.lit(steps))).alias("step"))
    stage = Window.partitionBy("model_stage").orderBy("step")   # one row for each step
    below = stage.rowsBetween(Window.unboundedPreceding, -1)
    above = stage.rowsBetween(0, Window.unboundedFollowing)

    def total(column: str, frame: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    sums = grid.join(counted, ["model_stage", "step"], "left").select(
        "model_stage", "step", total("frauds", above).alias("tp"), total("others", above).alias("fp"), total("frauds", below).alias("fn"),
        total("others", below).alias("tn"), total("fraud_amount", below).cast("double").alias("missed_amount"),
        total("other_amount", above).cast("double").alias("blocked_amount")).filter("step >= 0")

    def share(whole: Column) -> Column:
        return F.coalesce(F.try_divide(F.col("tp"), whole), F.lit(0.0))

    return sums.select("model_stage", (F.col("step") / steps).alias("threshold"), "tp", "fp", "fn", "tn",
                       share(F.col("tp") + F.col("fp")).alias("precision"), share(F.col("tp") + F.col("fn")).alias("recall"),
                       "missed_amount", "blocked_amount")


def latest_metrics(runs: DataFrame) -> DataFrame:
    r = runs.filter((F.col("status") == "FINISHED") & F.col("stage").isNotNull())
    v = F.struct("run_id", "model_version", "ended_at", "accuracy", "f1", "roc_auc", "map50")
    return (r.groupBy("model_name", "stage").agg(F.max_by(v, F.struct("ended_at", "run_id")).alias("r"))
            .select("model_name", "stage", "r.*"))


def holds(condition: Column) -> Column:
    """The condition with NULL as false, so that rows without a value stay in the denominator."""
    return F.coalesce(condition, F.lit(False))


def serving_metrics(log: DataFrame, interval: str = "5 minutes", seconds: int = 300) -> DataFrame:
    """Per interval and stage: throughput, error share, latency percentiles, scores."""
    w = log.withColumn("window_start", F.window("request_timestamp", interval).start)
    keys = ["window_start", "model_stage"]
    ok = F.col("status") == "ok"
    g = w.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg((~ok).cast("double")).alias("error_share"),
        F.avg("fraud_probability").alias("mean_score"),
        F.avg(F.when(ok, holds(F.col("fraud_prediction") == 1).cast("double"))).alias("fraud_rate"))
    q = stats.exact_percentiles(w, keys, "total_latency_ms", [0.5, 0.99],
                                ["p50_latency_ms", "p99_latency_ms"], resolution=64)
    return g.join(q, keys, "left").select(
        "window_start", "model_stage", "requests",
        (F.col("requests") / F.lit(float(seconds))).alias("requests_per_s"),
        "error_share", "p50_latency_ms", "p99_latency_ms", "mean_score", "fraud_rate")


def serving_alerts(metrics: DataFrame, log: DataFrame, variants: DataFrame | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Sustained breaches on a five-minute grid that runs to ``as_of`` (else to the last request).

    Intervals without requests are part of the grid, so an outage raises alerts while it lasts. An
    alert fires when its condition held in every interval of its hold: error share > 1% (5 min), p99
    latency > 200 ms (10), under 0.1 requests/s (15), 1 h fraud rate more than 30% away from the 24 h
    rate (30), Production error share of the treatment above 1.5 x control (15), no request for over
    1 h (30).
    """
    step = 300
    end = F.lit(as_of).cast("timestamp") if as_of else metrics.agg(F.max("window_start")).scalar()
    last = F.timestamp_seconds(F.floor(F.unix_seconds(end) / step) * step)
    grid = metrics.groupBy("model_stage").agg(F.min("window_start").alias("start")).select(
        "model_stage", F.explode(F.sequence("start", F.greatest("start", last),
                                            F.expr(f"interval {step} seconds"))).alias("window_start"))
    dense = grid.join(metrics, ["model_stage", "window_start"], "left").fillna(0, ["requests", "requests_per_s"])

    def trailing(minutes: int, keys: Sequence[str] = ("model_stage",)) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy("window_start").rowsBetween(-(minutes * 60 // step) + 1, 0)

    def rate(minutes: int) -> Column:
        over = trailing(minutes)
        return F.try_divide(F.sum(F.col("fraud_rate") * F.col("requests")).over(over), F.sum("requests").over(over))

    conditions = {
        "high_error_rate": (F.col("error_share") > 0.01, 5),
        "high_latency": (F.col("p99_latency_ms") > 200, 10),
        "low_throughput": (F.col("requests_per_s") < 0.1, 15),
        "fraud_rate_shift": (F.abs(rate(60) - rate(1440)) > 0.3 * rate(1440), 30),
        "stale_data": ((F.sum("requests").over(trailing(60)) == 0) & (F.count("requests").over(trailing(60)) == 3600 // step), 30),
    }
    judged = dense.select("model_stage", "window_start", *[holds(c).alias(name) for name, (c, _) in conditions.items()])
    held = judged.select("model_stage", "window_start", *[
        (F.count_if(name).over(trailing(minutes)) >= minutes * 60 // step).alias(name)
        for name, (_, minutes) in conditions.items()])
    out = held.select("model_stage", "window_start", F.explode(F.filter(F.array(*[
        F.when(F.col(name), F.lit(name)) for name in conditions]), lambda x: x.isNotNull())).alias("alert")).select(
        "alert", "model_stage", "window_start")
    if variants is None:
        return out
    failed = holds(F.col("status") != "ok").cast("double")
    arms = (log.filter(F.col("model_stage") == "Production").join(variants, "customer_id")
            .groupBy(F.window("request_timestamp", f"{step} seconds").start.alias("window_start")).agg(
                F.avg(F.when(F.col("variant") == "treatment", failed)).alias("treatment"),
                F.avg(F.when(F.col("variant") == "control", failed)).alias("control")))
    compared = grid.filter(F.col("model_stage") == "Production").join(arms, "window_start", "left").withColumn(
        "worse", holds(F.col("treatment") > 1.5 * F.col("control")))
    errors = compared.withColumn("held", F.count_if("worse").over(trailing(15)) >= 15 * 60 // step).filter("held")
    return out.unionByName(errors.select(F.lit("treatment_errors").alias("alert"), "model_stage", "window_start"))


# -- experiments and shadow mode ------------------------------------------------------------------

def md5_mod(text: Column, m: int) -> Column:
    """The MD5 digest of ``text`` read as an unsigned 128-bit integer, modulo ``m``.

    Folded over four 32-bit chunks so every intermediate value fits in a signed 64-bit integer.
    """
    h = F.md5(text)
    k = (1 << 32) % m
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("bigint")
        acc = (acc * k + chunk) % m
    return acc


def assign_variant(customers: DataFrame, experiment: str = "fraud_model_v2", split: float = 0.5,
                   active: bool = True) -> DataFrame:
    bucket = md5_mod(F.concat(F.lit(experiment + ":"), F.col("customer_id")), 10000).cast("int")
    treat = (bucket / 10000.0 < split) if active else F.lit(False)
    return customers.select("customer_id", bucket.alias("bucket"),
                            F.when(treat, "treatment").otherwise("control").alias("variant"))


def route_models(requests: DataFrame, variants: DataFrame,
                 shares: Sequence[tuple[str, int]] = (("Production", 90), ("Staging", 10))) -> DataFrame:
    """Stage by the first 4 bytes of MD5(customer) mod 100 against cumulative shares; treatment
    customers go to Staging."""
    cid = F.coalesce(F.col("customer_id"), F.lit(""))
    bucket = (F.conv(F.substring(F.md5(cid), 1, 8), 16, 10).cast("bigint") % 100).cast("int")
    cum = 0
    expr = None
    for name, share in shares:
        cum += share
        expr = F.when(bucket < cum, F.lit(name)) if expr is None else expr.when(bucket < cum, F.lit(name))
    stage = expr.otherwise(F.lit(shares[-1][0]))
    treated = variants.filter(F.col("variant") == "treatment").select("customer_id").withColumn("_t", F.lit(True))
    r = requests.join(treated, "customer_id", "left")
    return r.select("request_id", bucket.alias("bucket"),
                    F.when(F.col("_t"), F.lit("Staging")).otherwise(stage).alias("stage"))


def experiment_rows(log: DataFrame, variants: DataFrame) -> DataFrame:
    rows = log.filter((F.col("model_stage") == "Production") & (F.col("status") == "ok")
                      & F.col("customer_id").isNotNull())
    return rows.join(variants.select("customer_id", "variant"), "customer_id")


def experiment_stats(rows: DataFrame, digits: int | None = 4) -> DataFrame:
    per = rows.groupBy("variant").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("fraud_probability").alias("mean_score"),
        F.avg(holds(F.col("fraud_probability") >= 0.5).cast("double")).alias("fraud_rate"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    out = per.withColumn("traffic_share", F.col("requests") / total)
    if digits is not None:
        out = out.select("variant", "requests", *[F.round(c, digits).alias(c)
                                                  for c in ("mean_score", "fraud_rate", "traffic_share")])
    return out


def compare_variants(stats_df: DataFrame, min_total: int = 100, min_arm: int = 500,
                     min_gap: float = 0.02) -> DataFrame:
    s = stats_df.agg(
        F.max(F.when(F.col("variant") == "control", F.col("fraud_rate"))).alias("control_rate"),
        F.max(F.when(F.col("variant") == "treatment", F.col("fraud_rate"))).alias("treatment_rate"),
        F.max(F.when(F.col("variant") == "control", F.col("requests"))).alias("nc"),
        F.max(F.when(F.col("variant") == "treatment", F.col("requests"))).alias("nt"),
        F.sum("requests").alias("n"))
    both = F.col("nc").isNotNull() & F.col("nt").isNotNull()
    diff = F.col("treatment_rate") - F.col("control_rate")
    return s.select(
        F.when(both, F.col("control_rate")).alias("control_rate"),
        F.when(both, F.col("treatment_rate")).alias("treatment_rate"),
        F.when(both, diff).alias("abs_diff"),
        F.when(both & (F.col("control_rate") != 0), diff / F.col("control_rate")).alias("rel_diff"),
        F.coalesce(both & (F.col("n") >= min_total), F.lit(False)).alias("enough_data"),
        F.coalesce(both & (F.abs(diff) > min_gap) & (F.col("nc") >= min_arm) & (F.col("nt") >= min_arm),
                   F.lit(False)).alias("significant"))


def shadow_pairs(log: DataFrame) -> DataFrame:
    ok = log.filter(F.col("status") == "ok")
    p = ok.filter(F.col("model_stage") == "Production").select(
        "request_id", F.col("fraud_probability").alias("production_score"), "request_timestamp",
        F.col("total_latency_ms").alias("production_latency_ms"))
    s = ok.filter(F.col("model_stage") == "Shadow").select(
        "request_id", F.col("fraud_probability").alias("shadow_score"),
        F.col("total_latency_ms").alias("shadow_latency_ms"))
    j = p.join(s, "request_id")
    agree = (F.col("production_score") >= 0.5) == (F.col("shadow_score") >= 0.5)
    gap = F.abs(F.col("production_score") - F.col("shadow_score"))
    return j.withColumns({"agree": holds(agree), "score_gap": gap}).withColumn(
        "alert", holds(~F.col("agree") & (F.col("score_gap") > 0.2)))


SHADOW_COLUMNS = ("request_id", "production_score", "shadow_score", "agree", "score_gap", "alert",
                  "request_timestamp")


def shadow_stats(pairs: DataFrame, min_pairs: int = 50, min_agreement: float = 0.9) -> DataFrame:
    a = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.col("agree").cast("double")).alias("agreement_rate"),
                  F.avg("score_gap").alias("mean_gap"), F.max("score_gap").alias("max_gap"),
                  F.avg("production_latency_ms").alias("production_latency_ms"),
                  F.avg("shadow_latency_ms").alias("shadow_latency_ms"))
    return a.withColumn("alert", F.coalesce((F.col("agreement_rate") < min_agreement) &
                                            (F.col("pairs") >= min_pairs), F.lit(False)))


def shadow_disagreements(pairs: DataFrame, n: int = 100) -> DataFrame:
    return (pairs.filter(~F.col("agree"))
            .orderBy(F.col("request_timestamp").desc(), F.col("request_id").desc()).limit(n)
            .select(*SHADOW_COLUMNS))

"""Quality of the object detector against human boxes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOX = ("x", "y", "width", "height")


def overlap(a: Column, b: Column) -> Column:
    """Shared area of two boxes over the area that they cover together; 0 for boxes without an area."""
    wide = F.least(a["x"] + a["width"], b["x"] + b["width"]) - F.greatest(a["x"], b["x"])
    high = F.least(a["y"] + a["height"], b["y"] + b["height"]) - F.greatest(a["y"], b["y"])
    shared = wide * high
    real = F.least(wide, high, a["width"], a["height"], b["width"], b["height"]) > 0
    return F.when(real, shared / (a["width"] * a["height"] + b["width"] * b["height"] - shared)).otherwise(F.lit(0.0))


def match_boxes(detections: DataFrame, truths: DataFrame, least: float = 0.5) -> DataFrame:
    """Whether each detection hits a human box: class_name, confidence, detection_id, hit.

    Within an image and class, detections claim boxes by falling confidence, each the free box that it
    overlaps most. ``truths`` holds distinct boxes: image_id, class_name, x, y, width, height.
    """
    group = ["image_id", "class_name"]
    found = detections.select(*group, F.struct(
        (-F.col("confidence")).alias("order"), "detection_id", F.col("bbox_x").alias("x"), F.col("bbox_y").alias("y"),
        F.col("bbox_width").alias("width"), F.col("bbox_height").alias("height")).alias("box"))
    found = found.groupBy(*group).agg(F.array_sort(F.collect_list("box")).alias("found"))
    boxes = truths.groupBy(*group).agg(F.collect_list(F.struct(*BOX)).alias("free"))

    def claim(state: Column, box: Column) -> Column:
        best = F.array_max(F.transform(state["free"], lambda free: F.struct(
            overlap(box, free).alias("overlap"), *[(-free[c]).alias(c) for c in BOX])))
        hit = F.coalesce(best["overlap"] >= least, F.lit(False))
        left = F.filter(state["free"], lambda free: ~(hit & (free["x"] == -best["x"]) & (free["y"] == -best["y"])
                                                      & (free["width"] == -best["width"]) & (free["height"] == -best["height"])))
        return F.struct(left.alias("free"), F.concat(state["hits"], F.array(hit)).alias("hits"))

    none = F.array().cast("array<struct<x: double, y: double, width: double, height: double>>")
    start = F.struct(F.coalesce("free", none).alias("free"), F.array().cast("array<boolean>").alias("hits"))
    matched = found.join(boxes, group, "left").select(
        "class_name", F.explode(F.arrays_zip("found", F.aggregate("found", start, claim)["hits"].alias("hits"))).alias("row"))
    return matched.select("class_name", (-F.col("row.found.order")).alias("confidence"), "row.found.detection_id", F.col("row.hits").alias("hit"))


def average_precision(matched: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per class: detections, hits, and the sum over hits of the best precision at or after them.

    The detections are laid out in order over many partitions and counted in each; totals of the
    partitions before, and the best precision of those after, complete the figures. No task holds a
    whole class. ``store`` writes a table to shared storage and reads it back.
    """
    ordered = store(matched.repartitionByRange("class_name", F.desc("confidence"), "detection_id").withColumn("part", F.spark_partition_id()))
    hit = F.col("hit").cast("long")
    parts = Window.partitionBy("class_name").orderBy("part")
    before = ordered.groupBy("class_name", "part").agg(F.count("*").alias("n"), F.sum(hit).alias("h")).select(
        "class_name", "part", *[F.coalesce(F.sum(c).over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"{c}_before")
                                for c in ("n", "h")])
    inside = Window.partitionBy("class_name", "part")
    down = inside.orderBy(F.desc("confidence"), "detection_id").rowsBetween(Window.unboundedPreceding, 0)
    up = inside.orderBy("confidence", F.desc("detection_id")).rowsBetween(Window.unboundedPreceding, 0)
    counted = store(ordered.join(before, ["class_name", "part"]).withColumn(
        "precision", (F.col("h_before") + F.sum(hit).over(down)) / (F.col("n_before") + F.count("*").over(down))))
    after = counted.groupBy("class_name", "part").agg(F.max("precision").alias("best")).select(
        "class_name", "part", F.max("best").over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("best_after"))
    best = F.greatest(F.max("precision").over(up), "best_after")
    return counted.join(after, ["class_name", "part"]).withColumn("best", best).groupBy("class_name").agg(
        F.count("*").alias("detections"), F.sum(hit).alias("hits"), F.sum(F.when(F.col("hit"), F.col("best")).otherwise(0.0)).alias("precisions"))


def evaluate_detector(detections: DataFrame, tasks: DataFrame, boxes: DataFrame,
                      store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Precision, recall and average precision of each class on the images that people annotated."""
    done = tasks.filter((F.col("project") == "image_boxes") & F.exists("annotations", lambda a: ~F.coalesce(a["was_cancelled"], F.lit(False))))
    images = done.select(F.col("data.image_id").alias("image_id")).distinct()
    truths = boxes.select("image_id", F.col("label").alias("class_name"), *BOX).filter("class_name is not null").distinct()
    truths = truths.join(images, "image_id", "left_semi")
    figures = average_precision(match_boxes(detections.join(images, "image_id", "left_semi"), truths), store)
    both = truths.groupBy("class_name").agg(F.count("*").alias("truths")).join(figures, "class_name", "full").fillna(0)

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return both.select("class_name", "truths", "detections", "hits", share("hits", "detections").alias("precision"),
                       share("hits", "truths").alias("recall"), share("precisions", "truths").alias("ap50"))

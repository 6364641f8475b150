"""Image datasets: ingest validation, storage scans, pixel measures, detections, labelling tasks,
box datasets, splits, label files and dataset checks.

Relational steps are DataFrame plans. Pixel work (quality measures, fingerprints, detectors) runs
per partition with NumPy inside ``mapInPandas``: Spark partitions and schedules the images, each
task decodes only its own rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from riskloom.operators import stats
from riskloom.sources import messages as msg

SOURCE_TYPES = ("ip_camera", "edge_device", "batch_scan", "api_upload")
SCHEMES = ("s3://", "lakefs://", "minio://")
IMAGE_SUFFIX = r"(?i)\.(jpg|jpeg|png|webp)$"
# RFC 4122 namespace for URLs, used for name-based (version 5) image ids.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def uuid5_url(name: Column) -> Column:
    """RFC 4122 version-5 UUID of ``name`` in the URL namespace, as lower-case hyphenated text."""
    h = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    variant = F.lpad(F.lower(F.conv(((F.conv(F.substring(h, 17, 2), 16, 10).cast("int")
                                       .bitwiseAND(0x3F)).bitwiseOR(0x80)).cast("string"), 10, 16)), 2, "0")
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 19, 2)), F.substring(h, 21, 12))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_format(path: Column) -> Column:
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def parse_iso(text: Column) -> Column:
    return F.coalesce(F.try_to_timestamp(text), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def ingest_messages(messages: DataFrame, topic: str = msg.IMAGE_TOPIC) -> DataFrame:
    """Parsed image messages with a validity flag."""
    m = messages.filter(F.col("topic") == topic).withColumn("obj", F.from_json("msg_value", msg.JSON_MAP))

    def get(key: str) -> Column:
        return msg.get("obj", key)

    path = get("storage_path")
    valid = (F.col("obj").isNotNull() & get("image_id").isNotNull() & path.isNotNull()
             & get("source_type").isNotNull() & get("timestamp").isNotNull()
             & get("source_type").isin(list(SOURCE_TYPES))
             & (path.startswith(SCHEMES[0]) | path.startswith(SCHEMES[1]) | path.startswith(SCHEMES[2])))
    return m.withColumn("valid", F.coalesce(valid, F.lit(False)))


def _with_objects(parsed: DataFrame, objects: DataFrame) -> DataFrame:
    """Valid messages with their image id and whether the storage listing has their image."""
    listing = objects.select("storage_path").distinct().withColumn("listed", F.lit(True))
    valid = parsed.filter("valid").withColumn("image_id", msg.get("obj", "image_id")).withColumn(
        "storage_path", msg.get("obj", "storage_path"))
    return valid.join(listing, "storage_path", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def _letters(rows: DataFrame, error: str) -> DataFrame:
    return rows.select("kafka_partition", "kafka_offset", F.lit(error).alias("error_type"), F.col("msg_value").alias("original_value"))


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Messages that are invalid, as ``ValidationError``."""
    return _letters(parsed.filter(~F.col("valid")), "ValidationError")


def storage_errors(parsed: DataFrame, manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Valid messages whose image is not in the storage listing ``objects``, as ``StorageError``.

    Messages of an image that is already known are repeats, not errors.
    """
    place = F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")
    valid = _with_objects(parsed, objects)
    ingested = valid.filter("listed").groupBy("image_id").agg(F.min(place).alias("ingested"))
    missing = (valid.filter(~F.col("listed")).join(manifest.select("image_id").distinct(), "image_id", "left_anti")
               .join(ingested, "image_id", "left").filter(F.col("ingested").isNull() | (place < F.col("ingested"))))
    return _letters(missing, "StorageError")


def new_image_events(parsed: DataFrame, manifest: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """First valid message per image id, for images not yet in the manifest.

    With the storage listing ``objects``, messages whose image is gone don't count.
    """
    v = parsed.filter("valid") if objects is None else _with_objects(parsed, objects).filter("listed")
    meta = F.from_json(msg.get("obj", "metadata"), msg.JSON_MAP)
    v = v.select("kafka_timestamp", "kafka_partition", "kafka_offset",
                 msg.get("obj", "image_id").alias("image_id"),
                 msg.get("obj", "storage_path").alias("storage_path"),
                 msg.get("obj", "source_type").alias("source_type"),
                 F.coalesce(parse_iso(msg.get(meta, "captured_at")), parse_iso(msg.get("obj", "timestamp")))
                 .alias("captured_at"))
    first = (v.groupBy("image_id")
             .agg(F.min_by(F.struct(*[F.col(c) for c in v.columns if c != "image_id"]),
                           F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")).alias("m"))
             .select("image_id", "m.*"))
    known = manifest.select("image_id").distinct()
    new = first.join(known, "image_id", "left_anti")
    path = F.col("storage_path")
    return new.select("image_id", "storage_path", file_name(path).alias("filename"),
                      file_format(path).alias("format"), "source_type", "captured_at", "kafka_offset")


def scan_new_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Image files of a storage listing (``storage_path``) whose path-derived id is not known."""
    files = listing.select("storage_path").filter(F.col("storage_path").rlike(IMAGE_SUFFIX)).distinct()
    files = files.withColumn("image_id", uuid5_url(F.col("storage_path")))
    new = files.join(manifest.select("image_id").distinct(), "image_id", "left_anti")
    p = F.col("storage_path")
    return new.select("image_id", "storage_path", file_name(p).alias("filename"), file_format(p).alias("format"))


def storage_audit(parsed: DataFrame, manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Images that are known but not stored, stored but not known, or stored with another size.

    An image is known from the ``manifest`` or from a valid message in ``parsed``.
    """
    registered = manifest.groupBy("storage_path").agg(F.min("file_size").alias("_least"), F.max("file_size").alias("_most"))
    announced = parsed.filter("valid").select(msg.get("obj", "storage_path").alias("storage_path")).distinct().withColumn("announced", F.lit(True))
    listed = objects.select("storage_path", "size_bytes").distinct()
    every = registered.join(announced, "storage_path", "full").join(listed.withColumn("_listed", F.lit(True)), "storage_path", "full")
    in_manifest, told = F.col("_least").isNotNull(), F.coalesce("announced", F.lit(False))
    size, known = F.col("size_bytes"), in_manifest | told
    problem = (F.when(F.col("_listed").isNull(), "missing_object")
               .when(~known & F.col("storage_path").rlike(IMAGE_SUFFIX), "unregistered")
               .when(in_manifest & ((F.col("_least") != size) | (F.col("_most") != size)), "size_mismatch"))
    return every.select("storage_path", problem.alias("problem"), in_manifest.alias("in_manifest"), told.alias("announced"),
                        "size_bytes").filter("problem is not null and storage_path is not null")


# -- pixels -------------------------------------------------------------------------------------

def _bgr(row) -> np.ndarray | None:
    h, w, c = int(row.height), int(row.width), int(row.channels)
    buf = row.pixels
    if c != 3 or h <= 0 or w <= 0 or buf is None or len(buf) != h * w * 3:
        return None
    return np.frombuffer(bytes(buf), dtype=np.uint8).reshape(h, w, 3)


def _grey(row) -> np.ndarray | None:
    bgr = _bgr(row)
    if bgr is None:
        return None
    bgr = bgr.astype(np.int64)
    # 0.299 R + 0.587 G + 0.114 B rounded half up, in exact integer arithmetic.
    g = (299 * bgr[:, :, 2] + 587 * bgr[:, :, 1] + 114 * bgr[:, :, 0] + 500) // 1000
    return g.astype(np.float64)


QUALITY_SCHEMA = T.StructType([T.StructField("image_id", T.StringType()), T.StructField("status", T.StringType()),
                               T.StructField("sharpness", T.DoubleType()), T.StructField("brightness", T.DoubleType()),
                               T.StructField("contrast", T.DoubleType())])


def _quality_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            g = _grey(row)
            if g is None:
                out.append((row.image_id, "corrupt", None, None, None))
                continue
            p = np.pad(g, 1, mode="reflect") if min(g.shape) > 1 else np.pad(g, 1, mode="edge")
            lap = p[:-2, 1:-1] + p[2:, 1:-1] + p[1:-1, :-2] + p[1:-1, 2:] - 4 * g
            out.append((row.image_id, "ok", float(lap.var()), float(g.mean()), float(g.std())))
        yield pd.DataFrame(out, columns=[f.name for f in QUALITY_SCHEMA.fields])


def image_quality(pixels: DataFrame) -> DataFrame:
    """Sharpness (Laplacian variance), brightness (mean) and contrast (std) of greyscale pixels."""
    return pixels.select("image_id", "height", "width", "channels", "pixels").mapInPandas(
        _quality_batches, QUALITY_SCHEMA)


FINGERPRINT_SCHEMA = T.StructType([T.StructField("image_id", T.StringType()),
                                   T.StructField("status", T.StringType()),
                                   T.StructField("dhash", T.StringType())])


def _area_resize(image: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Area-average resize: each output cell is the mean of the source cells it covers, even in part.

    ``image`` holds whole numbers, with or without channels, so the running sums are exact.
    """
    def edges(size: int, out: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.linspace(0, size, out + 1)
        low = np.floor(at[:-1]).astype(int)
        return low, np.maximum(np.ceil(at[1:]).astype(int), low + 1)

    (top, bottom), (left, right) = edges(image.shape[0], out_h), edges(image.shape[1], out_w)
    sums = np.zeros((image.shape[0] + 1, image.shape[1] + 1, *image.shape[2:]), np.int64)
    sums[1:, 1:] = image.astype(np.int64).cumsum(axis=0).cumsum(axis=1)
    rows = sums[bottom] - sums[top]
    area = np.multiply.outer(bottom - top, right - left).reshape(out_h, out_w, *[1] * (image.ndim - 2))
    return (rows[:, right] - rows[:, left]) / area


def _fingerprint_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            g = _grey(row)
            if g is None:
                out.append((row.image_id, "corrupt", None))
                continue
            small = _area_resize(g, 8, 9)
            bits = (small[:, 1:] > small[:, :-1]).astype(np.uint8).reshape(-1)
            out.append((row.image_id, "ok", hashlib.md5(bits.tobytes()).hexdigest()))
        yield pd.DataFrame(out, columns=["image_id", "status", "dhash"])


def image_fingerprints(pixels: DataFrame) -> DataFrame:
    """Difference hash: 9 × 8 greyscale thumbnail, 64 right-brighter-than-left bits, MD5 of the bits."""
    return pixels.select("image_id", "height", "width", "channels", "pixels").mapInPandas(
        _fingerprint_batches, FINGERPRINT_SCHEMA)


def letterbox_geometry(images: DataFrame, size: int = 640) -> DataFrame:
    """Scale and centred padding to fit each image into ``size`` × ``size`` keeping its aspect."""
    d = images.groupBy("image_id").agg(F.first("width").alias("w"), F.first("height").alias("h"))
    ok = (F.col("w") > 0) & (F.col("h") > 0)
    scale = F.least(F.lit(float(size)) / F.col("w"), F.lit(float(size)) / F.col("h"))
    nw = F.floor(F.col("w") * scale).cast("int")
    nh = F.floor(F.col("h") * scale).cast("int")
    return d.select("image_id", F.when(ok, scale).alias("scale"), F.when(ok, nw).alias("new_width"),
                    F.when(ok, nh).alias("new_height"),
                    F.when(ok, F.floor((F.lit(size) - nw) / 2).cast("int")).alias("pad_left"),
                    F.when(ok, F.floor((F.lit(size) - nh) / 2).cast("int")).alias("pad_top"))


PADDING = 114   # grey level around a letterboxed image
LETTERBOX_ROWS = 16   # images handed on at once; each takes over a megabyte


def letterbox_images(pixels: DataFrame, size: int = 640) -> DataFrame:
    """Each image resized to fit ``size`` × ``size`` with its aspect kept, centred on grey padding.

    Returns the padded pixels with the size and place of the image among them; an image whose pixels do
    not match its dimensions has the status ``corrupt`` and NULLs.
    """
    places = ["new_width", "new_height", "pad_left", "pad_top"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part in range(0, len(pdf), LETTERBOX_ROWS):
                out = []
                for row in pdf.iloc[part:part + LETTERBOX_ROWS].itertuples(index=False):
                    image = _bgr(row)
                    if image is None:
                        out.append((row.image_id, "corrupt", *[None] * 5))
                        continue
                    h, w = image.shape[:2]
                    scale = min(size / w, size / h)
                    new_h, new_w = int(h * scale), int(w * scale)
                    top, left = (size - new_h) // 2, (size - new_w) // 2
                    padded = np.full((size, size, 3), PADDING, np.uint8)
                    padded[top:top + new_h, left:left + new_w] = np.floor(_area_resize(image, new_h, new_w) + 0.5)
                    out.append((row.image_id, "ok", new_w, new_h, left, top, padded.tobytes()))
                yield pd.DataFrame(out, columns=["image_id", "status", *places, "pixels"]).astype(dict.fromkeys(places, "Int32"))

    return pixels.select("image_id", "height", "width", "channels", "pixels").mapInPandas(
        run, "image_id string, status string, new_width int, new_height int, pad_left int, pad_top int, pixels binary")


DETECTION_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()), T.StructField("class_name", T.StringType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()), T.StructField("x2", T.DoubleType()), T.StructField("y2", T.DoubleType())])


def bright_region_detector(grey: np.ndarray) -> list[tuple[str, float, float, float, float, float]]:
    """A minimal detector: the bounding box of pixels brighter than mean + 1 std, with the share of
    such pixels inside the box as confidence. Returns (class, confidence, x1, y1, x2, y2) in pixels."""
    if grey.size == 0 or grey.std() == 0:
        return []
    mask = grey > grey.mean() + grey.std()
    if not mask.any():
        return []
    ys, xs = np.nonzero(mask)
    x1, x2, y1, y2 = xs.min(), xs.max() + 1, ys.min(), ys.max() + 1
    conf = float(mask[y1:y2, x1:x2].mean())
    return [("bright_object", conf, float(x1), float(y1), float(x2), float(y2))]


def detect_objects(pixels: DataFrame, manifest: DataFrame,
                   model_fn: Callable[[np.ndarray], list] = bright_region_detector,
                   min_confidence: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Run ``model_fn`` on unprocessed images; keep boxes from ``min_confidence`` as unit x, y, w, h.

    Returns (detections, manifest with processed images marked). The detector is called once per
    image inside tasks; load heavy models once per task in ``model_fn``'s closure.
    """
    todo = manifest.filter(~F.col("processed")).select("image_id").distinct()
    px = pixels.join(todo, "image_id", "left_semi").select("image_id", "height", "width", "channels", "pixels")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                g = _grey(row)
                if g is None:
                    continue
                for cls, conf, x1, y1, x2, y2 in model_fn(g):
                    out.append((row.image_id, cls, conf, x1 / row.width, y1 / row.height,
                                x2 / row.width, y2 / row.height))
            yield pd.DataFrame(out, columns=[f.name for f in DETECTION_SCHEMA.fields])

    raw = px.mapInPandas(run, DETECTION_SCHEMA)
    det = raw.filter(F.col("confidence") >= min_confidence).select(
        "image_id", "class_name", "confidence", F.col("x1").alias("bbox_x"), F.col("y1").alias("bbox_y"),
        (F.col("x2") - F.col("x1")).alias("bbox_width"), (F.col("y2") - F.col("y1")).alias("bbox_height"))
    scanned = px.select("image_id").distinct().withColumn("_done", F.lit(True))
    marked = manifest.join(scanned, "image_id", "left").withColumn(
        "processed", F.col("processed") | F.coalesce(F.col("_done"), F.lit(False))).drop("_done")
    return det, marked


# -- labelling tasks and box datasets ---------------------------------------------------------------

def preannotation_tasks(manifest: DataFrame, detections: DataFrame, min_confidence: float = 0.25) -> DataFrame:
    images = manifest.filter(F.col("processed")).select("image_id").distinct()

    def clamp(c: str) -> Column:
        return F.least(F.greatest(F.col(c) * 100.0, F.lit(0.0)), F.lit(100.0))

    boxes = detections.filter(F.col("confidence") >= min_confidence).select(
        "image_id", "detection_id", "confidence",
        F.struct(F.col("class_name").alias("label"), clamp("bbox_x").alias("x"), clamp("bbox_y").alias("y"),
                 clamp("bbox_width").alias("width"), clamp("bbox_height").alias("height")).alias("box"))
    per = boxes.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("detection_id", "box"))).alias("_b"),
        F.avg("confidence").alias("mean_confidence"))
    j = images.join(per, "image_id", "left")
    empty = F.array().cast("array<struct<label:string,x:double,y:double,width:double,height:double>>")
    count = F.when(F.col("_b").isNull(), F.lit(0)).otherwise(F.size("_b"))
    return j.select("image_id", count.cast("int").alias("box_count"),
                    "mean_confidence",
                    F.coalesce(F.transform("_b", lambda e: e["box"]), empty).alias("boxes"))


def annotator(completed_by: Column) -> Column:
    email = F.get_json_object(completed_by, "$.email")
    user = F.get_json_object(completed_by, "$.username")
    bare = F.when(completed_by.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(completed_by))
    return F.coalesce(email, user, bare, F.lit("unknown"))


def extract_boxes(tasks: DataFrame) -> DataFrame:
    t = tasks.filter(F.col("project") == "image_boxes").select(
        F.col("id").alias("task_id"), F.col("data.image_id").alias("image_id"),
        F.posexplode("annotations").alias("ann_index", "a"))
    t = t.filter(~F.coalesce(F.col("a.was_cancelled"), F.lit(False)))
    r = t.select("task_id", "image_id", "ann_index", annotator(F.col("a.completed_by")).alias("annotator"),
                 F.posexplode("a.result").alias("result_index", "r"))
    labels = F.col("r.value.rectanglelabels")
    r = r.filter((F.col("r.type") == "rectanglelabels") & (F.coalesce(F.size(labels), F.lit(0)) > 0))
    return r.select("task_id", "image_id", F.col("ann_index").cast("int"), F.col("result_index").cast("int"),
                    F.try_element_at(labels, F.lit(1)).alias("label"),
                    (F.col("r.value.x") / 100).alias("x"), (F.col("r.value.y") / 100).alias("y"),
                    (F.col("r.value.width") / 100).alias("width"), (F.col("r.value.height") / 100).alias("height"),
                    "annotator")


def accept_predictions(tasks: DataFrame, default_confidence: float = 0.8) -> DataFrame:
    t = tasks.filter((F.col("project") == "image_boxes") & (F.size("annotations") == 0)
                     & (F.size("predictions") > 0))
    p = t.select(F.col("id").alias("task_id"), F.col("data.image_id").alias("image_id"),
                 F.try_element_at("predictions", F.lit(1)).alias("p"))
    r = p.select("task_id", "image_id", F.coalesce(F.col("p.score"), F.lit(default_confidence)).alias("confidence"),
                 F.posexplode("p.result").alias("box_index", "r"))
    labels = F.col("r.value.rectanglelabels")
    r = r.filter(F.coalesce(F.size(labels), F.lit(0)) > 0)
    return r.select("task_id", "image_id", F.col("box_index").cast("int"),
                    F.try_element_at(labels, F.lit(1)).alias("label"),
                    (F.col("r.value.x") / 100).alias("x"), (F.col("r.value.y") / 100).alias("y"),
                    (F.col("r.value.width") / 100).alias("width"), (F.col("r.value.height") / 100).alias("height"),
                    "confidence")


def box_training_set(human: DataFrame, accepted: DataFrame, manifest: DataFrame) -> DataFrame:
    cols = ["image_id", "label", "x", "y", "width", "height"]
    boxes = human.select(*cols).unionByName(accepted.select(*cols)).distinct()
    boxes = boxes.join(manifest.select("image_id").distinct(), "image_id", "left_semi")
    classes = boxes.select("label").filter(F.col("label").isNotNull()).distinct()
    # One row per class name: a single ordered window over the class vocabulary. The join is left
    # to adaptive execution, which broadcasts the vocabulary after checking its actual size.
    classes = classes.withColumn("class_id", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
    j = boxes.join(classes, "label")
    return j.select("image_id", F.col("label").alias("class_name"), "class_id",
                    (F.col("x") + F.col("width") / 2).alias("cx"), (F.col("y") + F.col("height") / 2).alias("cy"),
                    "width", "height")


def split_by_image(boxes: DataFrame, share: float = 0.8, seed: int = 42) -> DataFrame:
    """floor(share × images) images to 'train' by a seeded hash of the id; the rest to 'val'."""
    per = boxes.groupBy("image_id").agg(F.count(F.lit(1)).alias("boxes"))
    k = F.floor(per.agg(F.count(F.lit(1))).scalar() * share).cast("bigint")
    h = per.withColumn("_h", F.xxhash64(F.lit(seed), F.col("image_id")))
    threshold = stats.kth_smallest(h, "_h", k)
    train = threshold.isNotNull() & (F.col("_h") <= threshold)
    return h.select("image_id", F.when(train, "train").otherwise("val").alias("split"), "boxes")


def split_report(splits: DataFrame, boxes: DataFrame) -> DataFrame:
    """Images, boxes and classes on each side of a ``split_by_image`` split."""
    return boxes.join(splits.select("image_id", "split"), "image_id").groupBy("split").agg(
        F.countDistinct("image_id").alias("images"), F.count(F.lit(1)).alias("boxes"), F.countDistinct("class_id").alias("classes"))


@pandas_udf(T.StringType())
def six_decimals(values: pd.Series) -> pd.Series:
    """Six decimals rounded from the exact binary value; the JVM rounds the shortest decimal text."""
    return values.map(lambda x: None if pd.isna(x) else f"{x:.6f}")


def export_box_labels(boxes: DataFrame) -> DataFrame:
    """Per image: 'class cx cy w h' lines (6 decimals), sorted, newline-joined."""
    sides = ["cx", "cy", "width", "height"]
    line = F.concat_ws(" ", F.col("class_id").cast("string"), *[six_decimals(c) for c in sides])
    per = boxes.select("image_id", "class_id", *sides, line.alias("line")).groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("class_id", *sides, "line"))).alias("b"))

    return per.select("image_id", F.array_join(F.col("b.line"), "\n").alias("label_text"))


def write_label_files(labels: DataFrame, splits: DataFrame, path: str) -> None:
    """One text file of labels per image, under a folder per split."""
    (labels.join(splits.select("image_id", "split"), "image_id")
     .select("split", "image_id", "label_text").write.mode("errorifexists").partitionBy("split", "image_id").text(path))


def image_dataset_checks(manifest: DataFrame, detections: DataFrame, human: DataFrame,
                         box_set: DataFrame) -> DataFrame:
    m = manifest.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("image_id").alias("ids"),
                     F.avg(F.col("source_commit").isNotNull().cast("double")).alias("coverage"))
    d = detections.agg(
        F.count_if((F.col("confidence") < 0) | (F.col("confidence") > 1)).alias("bad_conf"),
        F.count_if((F.col("bbox_x") < 0) | (F.col("bbox_y") < 0) | (F.col("bbox_width") < 0)
                   | (F.col("bbox_height") < 0) | (F.col("bbox_x") + F.col("bbox_width") > 1)
                   | (F.col("bbox_y") + F.col("bbox_height") > 1)).alias("bad_box"))
    empty_labels = human.agg(F.count_if(F.coalesce(F.col("label"), F.lit("")) == "")).scalar()
    backlog = manifest.filter(~F.col("processed")).agg(F.countDistinct("image_id")).scalar()
    samples = box_set.agg(F.count(F.lit(1))).scalar()
    row = m.withColumns({"bad_conf": d.select("bad_conf").scalar(), "bad_box": d.select("bad_box").scalar(),
                         "empty_labels": empty_labels, "backlog": backlog, "samples": samples})

    def check(name, observed, passed):
        return F.struct(F.lit(name).alias("check"), observed.cast("double").alias("observed"),
                        F.coalesce(passed, F.lit(False)).alias("passed"))
    c = F.col
    arr = F.array(
        check("manifest_not_empty", c("rows"), c("rows") >= 1),
        check("manifest_unique_ids", c("rows") - c("ids"), c("rows") - c("ids") == 0),
        check("detections_confidence", c("bad_conf"), c("bad_conf") == 0),
        check("detections_boxes", c("bad_box"), c("bad_box") == 0),
        check("labels_not_empty", c("empty_labels"), c("empty_labels") == 0),
        check("backlog", c("backlog"), c("backlog") < 1000),
        check("enough_samples", c("samples"), c("samples") >= 100),
        check("commit_coverage", c("coverage"), c("coverage") >= 0.95))
    return row.select(F.explode(arr).alias("c")).select("c.*")


def class_balance(box_set: DataFrame, limit: float = 10.0) -> DataFrame:
    per = box_set.groupBy("class_name").agg(F.count(F.lit(1)).alias("n"))
    a = per.agg(F.count(F.lit(1)).cast("int").alias("classes"), F.max("n").alias("max_count"),
                F.min("n").alias("min_count"))
    ratio = F.when(F.col("classes") >= 2, F.col("max_count") / F.col("min_count"))
    return a.select("classes", "max_count", "min_count", ratio.cast("double").alias("ratio"),
                    ((F.col("classes") < 2) | F.coalesce(ratio <= limit, F.lit(False))).alias("passed"))


def detection_summary(detections: DataFrame, k: int = 5) -> DataFrame:
    per = detections.groupBy("class_name").agg(F.count(F.lit(1)).alias("detections"),
                                               F.avg("confidence").alias("mean_confidence"))
    top = per.orderBy(F.col("detections").desc(), "class_name").limit(k)
    w = Window.orderBy(F.col("detections").desc(), "class_name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "class_name", "detections",
                      "mean_confidence")


def annotation_backlog(manifest: DataFrame, tasks: DataFrame, runs: DataFrame,
                       model_name: str = "box_detector", due_at: int = 100) -> DataFrame:
    last = runs.filter(F.col("model_name") == model_name).agg(F.max("started_at")).scalar()
    unprocessed = manifest.filter(~F.col("processed")).agg(F.countDistinct("image_id")).scalar()
    ann = tasks.filter(F.col("project") == "image_boxes").select(F.explode("annotations").alias("a"))
    ann = ann.filter(~F.coalesce(F.col("a.was_cancelled"), F.lit(False)))
    created = parse_iso(F.col("a.created_at"))
    new = ann.filter(last.isNull() | (created > last)).agg(F.count(F.lit(1))).scalar()
    one = manifest.sparkSession.range(1)
    return one.select(unprocessed.cast("bigint").alias("unprocessed"), new.cast("bigint").alias("new_annotations"),
                      (unprocessed >= due_at).alias("detection_due"), (new >= due_at).alias("training_due"))


"""Image dataset jobs: ingest stream (as a batch over the message log), scans, pixel measures,
detections, labelling tasks, box datasets and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import detector, images
from riskloom.plans.catalog import materialized, stored
from riskloom.sources import messages as msg
from riskloom.sources.tables import load

# Jobs of this module, in the order they are documented.
QUERIES = (
    "image_ingest_stream",
    "image_ingest_dead_letters",
    "image_scan",
    "image_storage_audit",
    "image_quality",
    "image_fingerprints",
    "letterbox_geometry",
    "letterbox_images",
    "detect_objects",
    "preannotation_tasks",
    "extract_boxes",
    "evaluate_detector",
    "accept_predictions",
    "box_training_set",
    "split_by_image",
    "export_box_labels",
    "image_dataset_checks",
    "class_balance",
    "detection_summary",
    "annotation_backlog",
)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return images.ingest_messages(load(spark, root, "topic_messages"))


def image_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """First valid message per new image, as a validated ingest event."""
    return images.new_image_events(_parsed(spark, root), load(spark, root, "image_manifest"))


def image_ingest_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Invalid image messages with their position and error type."""
    return images.dead_letters(_parsed(spark, root))


def image_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan a storage listing for unknown images; the listing here is the paths the ingest topic
    announced (the stand-in for an object-store listing)."""
    p = _parsed(spark, root).filter(F.col("obj").isNotNull())
    listing = p.select(msg.get("obj", "storage_path").alias("storage_path")).filter(F.col("storage_path").isNotNull())
    return images.scan_new_files(listing, load(spark, root, "image_manifest"))


def image_storage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unregistered and wrongly sized images: what is known against what storage holds."""
    return images.storage_audit(_parsed(spark, root), load(spark, root, "image_manifest"), load(spark, root, "image_objects"))


def image_quality(spark: SparkSession, root: str) -> DataFrame:
    """Sharpness, brightness and contrast of each image's greyscale pixels."""
    return images.image_quality(load(spark, root, "image_pixels"))


def image_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Difference hash per image for finding duplicates."""
    return images.image_fingerprints(load(spark, root, "image_pixels"))


def letterbox_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Scale and padding to fit each image into the 640 × 640 detector input."""
    return images.letterbox_geometry(load(spark, root, "image_manifest"))


def letterboxed(spark: SparkSession, root: str) -> DataFrame:
    """The padded 640 × 640 pixels of every image with their digest, written once for the detector."""
    return materialized(spark, root, "letterboxed", lambda: images.letterbox_images(load(spark, root, "image_pixels")).withColumn(
        "pixels_sha256", F.sha2("pixels", 256)))


def letterbox_images(spark: SparkSession, root: str) -> DataFrame:
    """How each image was fitted into the 640 × 640 detector input, with a digest of the pixels.

    The pixels themselves are not read back: at over a megabyte each, one batch of a scan would fill gigabytes.
    """
    return letterboxed(spark, root).drop("pixels")


def detect_objects(spark: SparkSession, root: str) -> DataFrame:
    """Confident detector boxes on unprocessed images, as unit coordinates."""
    det, _ = images.detect_objects(load(spark, root, "image_pixels"), load(spark, root, "image_manifest"))
    return det


def preannotation_tasks(spark: SparkSession, root: str) -> DataFrame:
    """One pre-filled labelling task per processed image."""
    return images.preannotation_tasks(load(spark, root, "image_manifest"), load(spark, root, "detections"))


def extract_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every human rectangle annotation as a unit-scaled box."""
    return images.extract_boxes(load(spark, root, "review_tasks"))


def evaluate_detector(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and average precision of the detector per class, against human boxes."""
    return detector.evaluate_detector(load(spark, root, "detections"), load(spark, root, "review_tasks"),
                                      extract_boxes(spark, root), stored)


def accept_predictions(spark: SparkSession, root: str) -> DataFrame:
    """First-prediction boxes of image tasks nobody annotated."""
    return images.accept_predictions(load(spark, root, "review_tasks"))


def boxes(spark: SparkSession, root: str) -> DataFrame:
    """The gold box table (written once per session)."""
    def build():
        tasks = load(spark, root, "review_tasks")
        return images.box_training_set(images.extract_boxes(tasks), images.accept_predictions(tasks),
                                       load(spark, root, "image_manifest"))
    return materialized(spark, root, "box_training_set", build)


def box_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Distinct verified boxes of known images with class ids and centres."""
    return boxes(spark, root)


def split_by_image(spark: SparkSession, root: str) -> DataFrame:
    """Train/validation split of the box dataset by image."""
    return images.split_by_image(boxes(spark, root))


def export_box_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per-image label file text of the box dataset."""
    return images.export_box_labels(boxes(spark, root))


def image_dataset_checks(spark: SparkSession, root: str) -> DataFrame:
    """Data checks over the image tables."""
    return images.image_dataset_checks(load(spark, root, "image_manifest"), load(spark, root, "detections"),
                                       images.extract_boxes(load(spark, root, "review_tasks")), boxes(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Whether box classes are within a ten-to-one balance."""
    return images.class_balance(boxes(spark, root))


def detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """The five most detected classes with their mean confidence."""
    return images.detection_summary(load(spark, root, "detections"))


def annotation_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Whether detection or detector retraining is due."""
    return images.annotation_backlog(load(spark, root, "image_manifest"), load(spark, root, "review_tasks"),
                                     load(spark, root, "model_runs"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_IMG_CTE = """
im AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp, msg_value,
    CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS o
  FROM topic_messages WHERE topic = 'images.ingest'
),
iv AS (
  SELECT *, coalesce(o IS NOT NULL AND json_extract_string(o, '$.image_id') IS NOT NULL
    AND json_extract_string(o, '$.storage_path') IS NOT NULL AND json_extract_string(o, '$.source_type') IS NOT NULL
    AND json_extract_string(o, '$.timestamp') IS NOT NULL
    AND json_extract_string(o, '$.source_type') IN ('ip_camera', 'edge_device', 'batch_scan', 'api_upload')
    AND (starts_with(json_extract_string(o, '$.storage_path'), 's3://')
         OR starts_with(json_extract_string(o, '$.storage_path'), 'lakefs://')
         OR starts_with(json_extract_string(o, '$.storage_path'), 'minio://')), false) AS valid
  FROM im
)"""

IMAGE_INGEST_DEAD_LETTERS_SQL = f"""WITH {_IMG_CTE}
SELECT kafka_partition, kafka_offset, 'ValidationError' AS error_type, msg_value AS original_value FROM iv WHERE NOT valid"""

IMAGE_INGEST_STREAM_SQL = f"""WITH {_IMG_CTE},
iw AS (SELECT *, json_extract_string(o, '$.image_id') AS image_id FROM iv WHERE valid),
f AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS rn FROM iw)
SELECT image_id, json_extract_string(o, '$.storage_path') AS storage_path,
  regexp_extract(json_extract_string(o, '$.storage_path'), '[^/]*$') AS filename,
  CASE WHEN contains(regexp_extract(json_extract_string(o, '$.storage_path'), '[^/]*$'), '.')
       THEN lower(regexp_extract(json_extract_string(o, '$.storage_path'), '[^.]*$')) END AS format,
  json_extract_string(o, '$.source_type') AS source_type,
  coalesce(TRY_CAST(json_extract_string(o, '$.metadata.captured_at') AS TIMESTAMPTZ),
           TRY_CAST(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ)) AS captured_at,
  kafka_offset
FROM f WHERE rn = 1 AND image_id NOT IN (SELECT image_id FROM image_manifest WHERE image_id IS NOT NULL)"""

IMAGE_STORAGE_AUDIT_SQL = f"""WITH {_IMG_CTE},
told AS (SELECT DISTINCT json_extract_string(o, '$.storage_path') AS storage_path FROM iv WHERE valid),
p AS (SELECT storage_path FROM told UNION SELECT storage_path FROM image_manifest UNION SELECT storage_path FROM image_objects),
j AS (
  SELECT p.storage_path, p.storage_path IN (SELECT storage_path FROM image_manifest) AS in_manifest,
    p.storage_path IN (SELECT storage_path FROM told) AS announced, o.size_bytes,
    EXISTS (SELECT 1 FROM image_manifest m WHERE m.storage_path = p.storage_path AND m.file_size <> o.size_bytes) AS differs
  FROM p LEFT JOIN image_objects o USING (storage_path)
)
SELECT storage_path, 'missing_object' AS problem, in_manifest, announced, size_bytes FROM j WHERE size_bytes IS NULL
UNION ALL SELECT storage_path, 'unregistered', in_manifest, announced, size_bytes FROM j
  WHERE size_bytes IS NOT NULL AND NOT in_manifest AND NOT announced AND regexp_matches(lower(storage_path), '\\.(jpg|jpeg|png|webp)$')
UNION ALL SELECT storage_path, 'size_mismatch', in_manifest, announced, size_bytes FROM j WHERE differs"""

LETTERBOX_GEOMETRY_SQL = """
WITH d AS (SELECT image_id, first(width) AS w, first(height) AS h FROM image_manifest GROUP BY image_id),
s AS (SELECT *, w > 0 AND h > 0 AS ok, least(640.0 / w, 640.0 / h) AS sc FROM d)
SELECT image_id, CASE WHEN ok THEN sc END AS scale,
  CASE WHEN ok THEN CAST(floor(w * sc) AS INTEGER) END AS new_width,
  CASE WHEN ok THEN CAST(floor(h * sc) AS INTEGER) END AS new_height,
  CASE WHEN ok THEN CAST(floor((640 - floor(w * sc)) / 2) AS INTEGER) END AS pad_left,
  CASE WHEN ok THEN CAST(floor((640 - floor(h * sc)) / 2) AS INTEGER) END AS pad_top
FROM s"""

PREANNOTATION_TASKS_SQL = """
WITH img AS (SELECT DISTINCT image_id FROM image_manifest WHERE processed),
b AS (SELECT image_id, detection_id, confidence,
        {'label': class_name, 'x': least(greatest(bbox_x * 100.0, 0.0), 100.0),
         'y': least(greatest(bbox_y * 100.0, 0.0), 100.0), 'width': least(greatest(bbox_width * 100.0, 0.0), 100.0),
         'height': least(greatest(bbox_height * 100.0, 0.0), 100.0)} AS box
      FROM detections WHERE confidence >= 0.25),
g AS (SELECT image_id, list(box ORDER BY detection_id) AS boxes, avg(confidence) AS mc FROM b GROUP BY image_id)
SELECT img.image_id, CAST(coalesce(len(g.boxes), 0) AS INTEGER) AS box_count, g.mc AS mean_confidence,
  coalesce(g.boxes, []) AS boxes
FROM img LEFT JOIN g USING (image_id)"""

_ANNOTATOR = """coalesce(CASE WHEN json_valid(cb) THEN json_extract_string(cb, '$.email') END,
  CASE WHEN json_valid(cb) THEN json_extract_string(cb, '$.username') END,
  CASE WHEN regexp_matches(cb, '^\\s*-?[0-9]+\\s*$') THEN trim(cb) END, 'unknown')"""

_EXTRACT_CTE = f"""
ta AS (SELECT id AS task_id, data.image_id AS image_id, annotations FROM review_tasks WHERE project = 'image_boxes'),
a AS (SELECT task_id, image_id, i - 1 AS ann_index, annotations[i] AS ann
      FROM ta, LATERAL (SELECT unnest(range(1, len(annotations) + 1)) AS i)),
a2 AS (SELECT * FROM a WHERE NOT coalesce(ann.was_cancelled, false)),
r AS (SELECT task_id, image_id, ann_index, j - 1 AS result_index, ann.result[j] AS res, ann.completed_by AS cb
      FROM a2, LATERAL (SELECT unnest(range(1, len(ann.result) + 1)) AS j)),
human AS (
  SELECT task_id, image_id, CAST(ann_index AS INTEGER) AS ann_index, CAST(result_index AS INTEGER) AS result_index,
    res.value.rectanglelabels[1] AS label, res.value.x / 100 AS x, res.value.y / 100 AS y,
    res.value.width / 100 AS width, res.value.height / 100 AS height, {_ANNOTATOR} AS annotator
  FROM r WHERE res.type = 'rectanglelabels' AND coalesce(len(res.value.rectanglelabels), 0) > 0
),
tp AS (SELECT id AS task_id, data.image_id AS image_id, predictions[1] AS p FROM review_tasks
       WHERE project = 'image_boxes' AND len(annotations) = 0 AND len(predictions) > 0),
pr AS (SELECT task_id, image_id, coalesce(p.score, 0.8) AS confidence, k - 1 AS box_index, p.result[k] AS res
       FROM tp, LATERAL (SELECT unnest(range(1, len(p.result) + 1)) AS k)),
accepted AS (
  SELECT task_id, image_id, CAST(box_index AS INTEGER) AS box_index, res.value.rectanglelabels[1] AS label,
    res.value.x / 100 AS x, res.value.y / 100 AS y, res.value.width / 100 AS width, res.value.height / 100 AS height,
    confidence
  FROM pr WHERE coalesce(len(res.value.rectanglelabels), 0) > 0
),
bx AS (SELECT DISTINCT image_id, label, x, y, width, height FROM
       (SELECT image_id, label, x, y, width, height FROM human UNION ALL SELECT image_id, label, x, y, width, height FROM accepted)
       WHERE image_id IN (SELECT image_id FROM image_manifest)),
cls AS (SELECT label, CAST(row_number() OVER (ORDER BY label COLLATE "C") - 1 AS INTEGER) AS class_id
        FROM (SELECT DISTINCT label FROM bx WHERE label IS NOT NULL)),
boxset AS (SELECT bx.image_id, bx.label AS class_name, cls.class_id, bx.x + bx.width / 2 AS cx,
             bx.y + bx.height / 2 AS cy, bx.width, bx.height FROM bx JOIN cls USING (label))"""

EXTRACT_BOXES_SQL = f"WITH {_EXTRACT_CTE} SELECT * FROM human"
ACCEPT_PREDICTIONS_SQL = f"WITH {_EXTRACT_CTE} SELECT * FROM accepted"
BOX_TRAINING_SET_SQL = f"WITH {_EXTRACT_CTE} SELECT * FROM boxset"

EXPORT_BOX_LABELS_SQL = f"""WITH {_EXTRACT_CTE}
SELECT image_id, string_agg(printf('%d %.6f %.6f %.6f %.6f', class_id, cx, cy, width, height), chr(10)
                            ORDER BY class_id, cx, cy, width, height) AS label_text
FROM boxset GROUP BY image_id"""

CLASS_BALANCE_SQL = f"""WITH {_EXTRACT_CTE},
per_class AS (SELECT class_name, count(*) AS n FROM boxset GROUP BY class_name),
summary AS (SELECT CAST(count(*) AS INTEGER) AS classes, max(n) AS max_count, min(n) AS min_count FROM per_class)
SELECT classes, max_count, min_count, CASE WHEN classes >= 2 THEN max_count / min_count END AS ratio,
  classes < 2 OR coalesce(max_count / min_count <= 10, false) AS passed FROM summary"""

DETECTION_SUMMARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY detections DESC, class_name) AS INTEGER) AS rank, class_name, detections,
  mean_confidence
FROM (SELECT class_name, count(*) AS detections, avg(confidence) AS mean_confidence FROM detections GROUP BY class_name)
ORDER BY detections DESC, class_name LIMIT 5"""

IMAGE_DATASET_CHECKS_SQL = f"""WITH {_EXTRACT_CTE},
v AS (SELECT
  (SELECT count(*) FROM image_manifest) AS rows,
  (SELECT count(DISTINCT image_id) FROM image_manifest) AS ids,
  (SELECT count(*) FROM detections WHERE confidence < 0 OR confidence > 1) AS bad_conf,
  (SELECT count(*) FROM detections WHERE bbox_x < 0 OR bbox_y < 0 OR bbox_width < 0 OR bbox_height < 0
      OR bbox_x + bbox_width > 1 OR bbox_y + bbox_height > 1) AS bad_box,
  (SELECT count(*) FROM human WHERE coalesce(label, '') = '') AS empty_labels,
  (SELECT count(DISTINCT image_id) FROM image_manifest WHERE NOT processed) AS backlog,
  (SELECT count(*) FROM boxset) AS samples,
  (SELECT avg(CASE WHEN source_commit IS NOT NULL THEN 1.0 ELSE 0.0 END) FROM image_manifest) AS coverage)
SELECT 'manifest_not_empty' AS "check", CAST(rows AS DOUBLE) AS observed, rows >= 1 AS passed FROM v
UNION ALL SELECT 'manifest_unique_ids', rows - ids, rows - ids = 0 FROM v
UNION ALL SELECT 'detections_confidence', bad_conf, bad_conf = 0 FROM v
UNION ALL SELECT 'detections_boxes', bad_box, bad_box = 0 FROM v
UNION ALL SELECT 'labels_not_empty', empty_labels, empty_labels = 0 FROM v
UNION ALL SELECT 'backlog', backlog, backlog < 1000 FROM v
UNION ALL SELECT 'enough_samples', samples, samples >= 100 FROM v
UNION ALL SELECT 'commit_coverage', coverage, coalesce(coverage >= 0.95, false) FROM v"""

ANNOTATION_BACKLOG_SQL = """
WITH lt AS (SELECT max(started_at) AS t FROM model_runs WHERE model_name = 'box_detector'),
a AS (SELECT unnest(annotations) AS ann FROM review_tasks WHERE project = 'image_boxes'),
n AS (SELECT count(*) AS k FROM a, lt WHERE NOT coalesce(ann.was_cancelled, false)
      AND (lt.t IS NULL OR coalesce(TRY_CAST(ann.created_at AS TIMESTAMPTZ),
                                    timezone('UTC', try_strptime(ann.created_at, '%Y-%m-%d %H:%M:%S'))) > lt.t)),
u AS (SELECT count(DISTINCT image_id) AS k FROM image_manifest WHERE NOT processed)
SELECT u.k AS unprocessed, n.k AS new_annotations, u.k >= 100 AS detection_due, n.k >= 100 AS training_due FROM u, n"""

# UUID version 5 of the path in the URL namespace: SHA-1 of namespace bytes + UTF-8 name, with the
# version nibble set to 5 and the variant bits to 10.
IMAGE_SCAN_SQL = f"""WITH {_IMG_CTE},
listing AS (SELECT DISTINCT json_extract_string(o, '$.storage_path') AS storage_path FROM im
            WHERE o IS NOT NULL AND json_extract_string(o, '$.storage_path') IS NOT NULL),
f AS (SELECT storage_path FROM listing WHERE regexp_matches(lower(storage_path), '[.](jpg|jpeg|png|webp)$')),
h AS (SELECT storage_path, sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(storage_path)) AS d FROM f),
u AS (SELECT storage_path, substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-' ||
        lower(printf('%02x', (CAST(('0x' || substr(d, 17, 2)) AS INTEGER) & 63) | 128)) || substr(d, 19, 2) || '-' ||
        substr(d, 21, 12) AS image_id FROM h)
SELECT image_id, storage_path, regexp_extract(storage_path, '[^/]*$') AS filename,
  CASE WHEN contains(regexp_extract(storage_path, '[^/]*$'), '.') THEN lower(regexp_extract(storage_path, '[^.]*$')) END AS format
FROM u WHERE image_id NOT IN (SELECT image_id FROM image_manifest WHERE image_id IS NOT NULL)"""

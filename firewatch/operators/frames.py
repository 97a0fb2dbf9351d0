"""Frame tagging as Spark jobs over a table of decoded frames.

Tables are keyed by (video_id, frame_idx); rows sharing a key are copies.
Work that reduces a frame to a few values (sampling keys, mean colour, top
labels) runs row by row before any de-duplication, so shuffles carry keys and
small results rather than pixel arrays. Only resizing, model scoring and
per-frame colour clustering use Python, through Arrow-batched functions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from firewatch.functions.pixels import channel_sum, frame_is_valid, swap_first_and_third
from firewatch.plans.workspace import Rounds
from firewatch.schemas import FRAME_KEY

# Share of each video's frames the tagging job analyses.
SAMPLE_FRACTION = 0.05
# Labels the tagging job flags, by output column.
TARGET_LABELS = {"person_detected": "person", "ice_cream_detected": "ice_cream"}
MODEL_SIDE = 224

# Ship this module's functions to Python workers by value, so tasks run
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sampling_plan(frames: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Per video: distinct frame count, target = max(1, floor(frames x
    fraction)) and step = frames div target. Reads key columns only. The
    fraction is applied as an exact decimal, so 400 x 0.05 is exactly 20."""
    counts = frames.select(*FRAME_KEY).distinct().groupBy("video_id").agg(F.count(F.lit(1)).alias("frames"))
    exact = F.lit(str(Decimal(str(fraction)))).cast("decimal(18,9)")
    target = F.greatest(F.lit(1).cast("long"), F.floor(F.col("frames") * exact).cast("long"))
    return counts.withColumn("target", target).withColumn("step", F.expr("frames div target"))


def sampled_keys(frames: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Keys of every step-th frame (0, step, 2 x step, ...) present."""
    plan = plan if plan is not None else sampling_plan(frames)
    keys = frames.select(*FRAME_KEY).distinct()
    return keys.join(plan.select("video_id", "step"), "video_id").filter(
        F.col("frame_idx") % F.col("step") == 0
    ).select(*FRAME_KEY)


def sample_frames(frames: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Whole rows of the sampled frames, one per key. Frames meet the plan
    (one small row per video) and are filtered where they are read, so only
    sampled frames' pixels reach the de-duplicating shuffle. The plan is stored
    first: its size is then known and no join shuffles frames to meet it."""
    plan = plan if plan is not None else sampling_plan(frames)
    steps = Rounds(frames.sparkSession, "sampling").keep(plan.select("video_id", "step"))
    sampled = frames.join(steps, "video_id").filter(F.col("frame_idx") % F.col("step") == 0)
    return sampled.select(*frames.columns).dropDuplicates(FRAME_KEY)


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (video_id, frame_idx), moving pixel arrays only for keys
    that repeat. Repeated keys are found from the key columns alone; rows of
    unique keys pass through where they are, and only the repeated ones are
    de-duplicated. The repeated keys are stored first, so Spark knows their size
    when it plans the joins."""
    repeated = frames.groupBy(*FRAME_KEY).count().filter(F.col("count") > 1).select(*FRAME_KEY)
    repeated = Rounds(frames.sparkSession, "repeated_frames").keep(repeated)
    unique_rows = frames.join(repeated, FRAME_KEY, "left_anti")
    repeated_rows = frames.join(repeated, FRAME_KEY, "left_semi").dropDuplicates(FRAME_KEY)
    return unique_rows.unionByName(repeated_rows)


def bgr_to_rgb(frames: DataFrame) -> DataFrame:
    """Frames with each pixel's channels reordered from B, G, R to R, G, B;
    invalid frames get NULL pixels. One row per key."""
    out = frames.select(
        *FRAME_KEY, "height", "width",
        F.when(frame_is_valid(), swap_first_and_third()).alias("pixels"),
    )
    return distinct_frames(out)


def dominant_color(frames: DataFrame) -> DataFrame:
    """Mean red, green and blue over all pixels of each valid frame, floored:
    the centre of a single colour cluster. Input pixels are B, G, R."""
    n = F.col("height").cast("long") * F.col("width").cast("long")
    valid = frames.filter(frame_is_valid() & (n > 0))
    means = valid.select(
        *FRAME_KEY,
        *[
            (channel_sum(offset) / n).cast("long").cast("int").alias(name)
            for name, offset in (("r", 2), ("g", 1), ("b", 0))
        ],
    )
    return means.dropDuplicates(FRAME_KEY)


def nearest_color(colors: DataFrame, palette: DataFrame) -> DataFrame:
    """Name each (r, g, b) by the palette entry at the least squared distance;
    the higher ordinal wins a tie. The palette is a fixed table: a scalar
    subquery gathers it into one array, so naming is a per-row expression with
    no join. An empty palette names nothing."""
    entry = F.struct(F.col("ordinal").alias("o"), "name", "r", "g", "b")
    colors = colors.withColumn("_palette", palette.select(F.collect_list(entry)).scalar())

    def dist(p):
        return (
            (F.col("r").cast("long") - p["r"]) * (F.col("r").cast("long") - p["r"])
            + (F.col("g").cast("long") - p["g"]) * (F.col("g").cast("long") - p["g"])
            + (F.col("b").cast("long") - p["b"]) * (F.col("b").cast("long") - p["b"])
        )

    scored = F.transform("_palette", lambda p: F.struct(dist(p).alias("d"), (-p["o"]).alias("neg_o"), p["name"].alias("name")))
    best = F.array_min(scored)
    return colors.withColumn("color_name", best["name"]).drop("_palette")


def top_k_classes(scores: str = "scores", k: int = 5) -> Column:
    """The ``k`` best (class_id, score) of a score array: score descending,
    NaN above every number, NULL below, ties by lower class id."""
    ranked = F.transform(
        F.col(scores),
        lambda s, i: F.struct(
            F.when(s.isNull(), 2).when(F.isnan(s), 0).otherwise(1).alias("kind"),
            (-s).alias("neg"),
            i.alias("class_id"),
            s.alias("score"),
        ),
    )
    return F.slice(F.array_sort(ranked), 1, k)


def top_k_labels(scores: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """Per scored frame, one row per rank 1..k: class_id, label and score."""
    tops = (
        scores.filter(F.col("scores").isNotNull())
        .select(*FRAME_KEY, F.posexplode(top_k_classes("scores", k)).alias("_p", "_t"))
        .select(*FRAME_KEY, (F.col("_p") + 1).alias("rank"), F.col("_t.class_id").alias("class_id"),
                F.col("_t.score").alias("score"))
        .dropDuplicates(FRAME_KEY + ["rank"])
    )
    named = labels.select("class_id", "label").dropDuplicates(["class_id"])
    return tops.join(named, "class_id", "left").select(*FRAME_KEY, "rank", "class_id", "label", "score")


def flag_labels(top: DataFrame, scored_keys: DataFrame, targets: dict[str, str] | None = None) -> DataFrame:
    """Per scored frame, one boolean per target label: is it among the frame's
    top labels (exact text)? Frames with no top rows get false."""
    targets = targets or TARGET_LABELS
    flags = top.groupBy(*FRAME_KEY).agg(
        *[F.bool_or(F.coalesce(F.col("label") == F.lit(t), F.lit(False))).alias(c) for c, t in targets.items()]
    )
    return scored_keys.join(flags, FRAME_KEY, "left").select(
        *FRAME_KEY, *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in targets]
    )


def detect_labels(
    frames: DataFrame, scores: DataFrame, labels: DataFrame, targets: dict[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(per sampled frame flags, frames processed per video). Frames are
    sampled first and only their scores are used; flags are NULL when a
    sampled frame has no score row or NULL scores."""
    targets = targets or TARGET_LABELS
    keys = sampled_keys(frames)
    own = scores.join(keys, FRAME_KEY, "left_semi").filter(F.col("scores").isNotNull())
    scored_keys = own.select(*FRAME_KEY).distinct()
    flags = flag_labels(top_k_labels(own, labels), scored_keys, targets)
    detections = keys.join(flags, FRAME_KEY, "left")
    processed = keys.groupBy("video_id").agg(F.count(F.lit(1)).alias("frames_processed"))
    return detections, processed


def detect_labels_and_color(
    frames: DataFrame, scores: DataFrame, labels: DataFrame, palette: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``detect_labels`` plus ``color_name``: the palette name of the
    full-size frame's dominant colour, computed only for frames where ice
    cream was detected."""
    detections, processed = detect_labels(frames, scores, labels)
    flagged = detections.filter(F.coalesce(F.col("ice_cream_detected"), F.lit(False))).select(*FRAME_KEY)
    flagged = Rounds(frames.sparkSession, "flagged_frames").keep(flagged)
    colours = nearest_color(dominant_color(frames.join(flagged, FRAME_KEY, "left_semi")), palette)
    out = detections.join(colours.select(*FRAME_KEY, "color_name"), FRAME_KEY, "left")
    out = out.withColumn(
        "color_name", F.when(F.coalesce(F.col("ice_cream_detected"), F.lit(False)), F.col("color_name"))
    )
    return out, processed


def video_detection_summary(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Per video: frames and step of its plan, sampled and scored frames,
    frames with a person or ice cream, and the ice-cream share."""
    plan = sampling_plan(frames)
    per_video = detections.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count("ice_cream_detected").alias("scored"),
        F.count_if(F.col("person_detected")).alias("person_frames"),
        F.count_if(F.col("ice_cream_detected")).alias("ice_cream_frames"),
    )
    out = plan.join(per_video, "video_id", "left").select(
        "video_id", "frames", "step",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("sampled", "scored", "person_frames", "ice_cream_frames")],
    )
    return out.withColumn(
        "ice_cream_share", F.when(F.col("scored") > 0, F.col("ice_cream_frames") / F.col("scored"))
    )


def video_color_summary(coloured: DataFrame) -> DataFrame:
    """Per video and colour name: ice-cream frames and their first and last
    frame index."""
    return (
        coloured.filter(F.col("color_name").isNotNull())
        .groupBy("video_id", "color_name")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.min("frame_idx").alias("first_frame_idx"),
            F.max("frame_idx").alias("last_frame_idx"),
        )
    )


# --- Python-side steps: resizing, scoring, colour clustering ---------------------------


def _bilinear_rgb(bgr: np.ndarray, h: int, w: int, out: int = MODEL_SIDE) -> np.ndarray:
    """Resize an H x W x 3 BGR frame to out x out RGB float32 with half-pixel
    centres and edge clamping."""
    img = bgr.reshape(h, w, 3)[:, :, ::-1].astype(np.float64)
    sy = np.clip((np.arange(out) + 0.5) * h / out - 0.5, 0, h - 1)
    sx = np.clip((np.arange(out) + 0.5) * w / out - 0.5, 0, w - 1)
    y0 = np.floor(sy).astype(np.int64)
    x0 = np.floor(sx).astype(np.int64)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (sy - y0)[:, None, None]
    fx = (sx - x0)[None, :, None]
    top = img[y0][:, x0] * (1 - fx) + img[y0][:, x1] * fx
    bottom = img[y1][:, x0] * (1 - fx) + img[y1][:, x1] * fx
    return (top * (1 - fy) + bottom * fy).astype(np.float32)


RESIZED_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_idx", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
    ]
)


def resize_frames(frames: DataFrame, side: int = MODEL_SIDE, rows_per_batch: int = 32) -> DataFrame:
    """Each frame as the model's ``side`` x ``side`` RGB float input, aspect
    ratio ignored; invalid frames give NULL. Output batches are kept small
    because every output row holds side x side x 3 floats."""

    def resize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), rows_per_batch):
                chunk = pdf.iloc[start : start + rows_per_batch]
                out = []
                for px, h, w in zip(chunk["pixels"], chunk["height"], chunk["width"]):
                    if px is None or h is None or w is None or h <= 0 or w <= 0 or len(px) != h * w * 3:
                        out.append(None)
                    else:
                        out.append(_bilinear_rgb(np.asarray(px), int(h), int(w), side).ravel())
                yield pd.DataFrame({"video_id": chunk["video_id"].values, "frame_idx": chunk["frame_idx"].values, "pixels": out})

    return frames.select(*FRAME_KEY, "height", "width", "pixels").mapInPandas(resize, RESIZED_SCHEMA)


def score_frames(
    frames: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
    batch_size: int = 64,
    side: int = MODEL_SIDE,
) -> DataFrame:
    """Class scores per frame from a caller-supplied model. ``make_predict_fn``
    is called once per Python worker and returns a function from a
    (batch, side, side, 3) float32 array to (batch, classes) scores. Invalid
    frames get NULL scores and are set apart before resizing."""
    from pyspark.ml.functions import predict_batch_udf

    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[[side, side, 3]],
    )
    valid = F.coalesce(frame_is_valid() & (F.col("height") > 0) & (F.col("width") > 0), F.lit(False))
    scored = resize_frames(frames.filter(valid), side).select(*FRAME_KEY, udf("pixels").alias("scores"))
    missing = frames.filter(~valid).select(*FRAME_KEY, F.lit(None).cast("array<float>").alias("scores"))
    return scored.unionByName(missing)


def colour_kmeans(rgb: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Weighted Lloyd's k-means over the distinct colours of one frame.
    Deterministic farthest-point start; runs until assignments stop
    changing. Returns (centres, pixel counts), largest cluster first."""
    colours, weights = np.unique(rgb, axis=0, return_counts=True)
    colours = colours.astype(np.float64)
    k = min(k, len(colours))
    first = int(np.argmax(weights))
    centres = [colours[first]]
    d2 = ((colours - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        nxt = int(np.argmax(d2))
        centres.append(colours[nxt])
        d2 = np.minimum(d2, ((colours - colours[nxt]) ** 2).sum(axis=1))
    c = np.array(centres)
    assign = None
    while True:
        dist = ((colours[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        new_assign = np.argmin(dist, axis=1)
        for j in range(k):
            if not np.any(new_assign == j):
                far = int(np.argmax(dist[np.arange(len(colours)), new_assign]))
                new_assign[far] = j
                dist[far] = 0
        if assign is not None and np.array_equal(new_assign, assign):
            break
        assign = new_assign
        c = np.array([np.average(colours[assign == j], axis=0, weights=weights[assign == j]) for j in range(k)])
    sizes = np.array([weights[assign == j].sum() for j in range(k)])
    order = np.argsort(-sizes, kind="stable")
    return c[order], sizes[order]


CLUSTER_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_idx", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("r", T.DoubleType()),
        T.StructField("g", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("pixels", T.LongType()),
    ]
)


def color_clusters(frames: DataFrame, k: int = 3) -> DataFrame:
    """Per valid frame, ``k`` colour clusters (fewer if the frame has fewer
    distinct colours): centre and pixel count, largest first. Each frame is
    clustered independently inside the task holding its row; copies of a
    frame give identical clusters, so only the small cluster rows are
    de-duplicated and pixel arrays never cross a shuffle."""

    def cluster(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for vid, idx, px in zip(pdf["video_id"], pdf["frame_idx"], pdf["pixels"]):
                rgb = np.asarray(px, dtype=np.int64).reshape(-1, 3)[:, ::-1]
                if len(rgb) == 0:
                    continue
                centres, sizes = colour_kmeans(rgb, k)
                for j, (cen, size) in enumerate(zip(centres, sizes), start=1):
                    rows.append((vid, idx, j, float(cen[0]), float(cen[1]), float(cen[2]), int(size)))
            yield pd.DataFrame(rows, columns=CLUSTER_SCHEMA.fieldNames())

    valid = frames.filter(frame_is_valid())
    clusters = valid.select(*FRAME_KEY, "pixels").mapInPandas(cluster, CLUSTER_SCHEMA)
    return clusters.dropDuplicates(FRAME_KEY + ["cluster"])

"""Groups of tracks that sound alike, whatever their genre.

The groups minimise the squared distances of tracks to their group's center
(k-means).  Good starting centers are found on a bounded sample, by several
trials; every further round moves the centers over all tracks, with one
aggregate each, until they come to rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions import clean_double
from tunelens.schema import AUDIO_FEATURES
from tunelens.sources.tables import output_dir, write_table

#: Tracks read to find the starting centers, and the trials made on them.
SAMPLE = 20_000
TRIALS = 8
#: Rounds over all tracks at most; centers at rest move less than ``REST`` standard deviations.
ROUNDS = 60
REST = 1e-3


def _lloyd(points: np.ndarray, centers: np.ndarray, rounds: int) -> tuple[float, np.ndarray]:
    """Centers after some rounds over ``points``, and the spread around them."""
    for _ in range(rounds):
        away = ((points[:, None] - centers) ** 2).sum(axis=2)
        own = away.argmin(axis=1)
        last, centers = centers, np.array([
            points[own == i].mean(axis=0) if (own == i).any() else points[away.min(axis=1).argmax()]
            for i in range(len(centers))])
        if np.abs(centers - last).max() < REST / 10:
            break
    return float(((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum()), centers


def starting_centers(points: np.ndarray, k: int) -> np.ndarray:
    """The best of several k-means runs over a sample; each starts from points far from each other."""
    rng, trials = np.random.default_rng(0), []
    for _ in range(TRIALS):
        centers = points[rng.integers(len(points), size=1)]
        while len(centers) < k:
            away = ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
            centers = np.vstack((centers, points[rng.choice(len(points), p=away / away.sum())]))
        trials.append(_lloyd(points, centers, 15))
    return _lloyd(points, min(trials, key=lambda t: t[0])[1], 200)[1]


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Number of the center nearest to each column of ``x``, from 0; the first one on a tie."""
    return np.array([((x - center[:, None]) ** 2).sum(axis=0) for center in centers]).argmin(axis=0)


def sound_groups(u: DataFrame, k: int = 8, features: Sequence[str] = AUDIO_FEATURES) -> tuple[DataFrame, DataFrame]:
    """The group of every complete track, and a profile of each group.

    ``u`` is the unique catalog.  Features are scaled to mean 0 and standard
    deviation 1; one without variance is left out.  Returns ``track_id`` with
    ``group_id`` (from 1, the largest group first), and per group its tracks and the
    mean of each feature.  Tracks with equal features share a group, so fewer
    combinations of features than ``k`` give fewer groups.
    """
    spark = u.sparkSession
    root = output_dir(spark, "sound_groups")
    clean = [clean_double(f) for f in features]
    complete = F.col("track_id").isNotNull()
    for c in clean:
        complete = complete & c.isNotNull()
    rows = u.where(complete).select("track_id", *[c.alias(f) for c, f in zip(clean, features)])
    write_table(rows, f"{root}/tracks")
    rows = spark.read.parquet(f"{root}/tracks")
    stats = rows.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                     *[F.coalesce(F.stddev_pop(f), F.lit(0.0)).alias(f"s_{f}") for f in features]).first()
    used = [f for f in features if stats[f"s_{f}"] > 1e-12 * abs(stats[f"m_{f}"] or 0.0)]
    # Without any difference between tracks, all lie at one point.
    width = max(len(used), 1)
    middle = np.array([stats[f"m_{f}"] for f in used] or [0.0])[:, None]
    unit = np.array([stats[f"s_{f}"] for f in used] or [1.0])[:, None]

    def points(batch: pa.RecordBatch) -> np.ndarray:
        """The scaled features, a column per track."""
        if not used:
            return np.zeros((1, batch.num_rows))
        return (np.array([batch.column(f).to_numpy() for f in used]) - middle) / unit

    # Chosen by hash, so the sample doesn't depend on the order of rows.
    drawn = rows.select(*features, F.xxhash64("track_id").alias("h")).orderBy("h", *features).limit(SAMPLE)
    sample = (np.array([[r[f] for f in used] or [0.0] for r in drawn.collect()], dtype=float).reshape(-1, width)
              - middle.T) / unit.T
    kinds = np.unique(sample, axis=0) if len(sample) else np.zeros((1, width))
    centers = starting_centers(sample, k) if len(kinds) > k else kinds
    names = [f"x{i}" for i in range(width)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tracks and summed points of each center, over all rows of a task."""
        found = np.zeros((len(centers), 1 + width))
        for batch in batches:
            x = points(batch)
            own = _nearest(x, centers)
            found[:, 0] += np.bincount(own, minlength=len(centers))
            for i, values in enumerate(x, 1):
                found[:, i] += np.bincount(own, values, len(centers))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(centers)), pa.int32()), *map(pa.array, found.T)], names=["group", "tracks", *names])

    columns = ", ".join(f"{name} double" for name in ["tracks", *names])
    for _ in range(ROUNDS if len(kinds) > 1 else 0):
        moved = centers.copy()
        for r in rows.select(*features).mapInArrow(sums, f"group int, {columns}").groupBy("group").agg(
                *[F.sum(name).alias(name) for name in ["tracks", *names]]).collect():
            if r.tracks:
                moved[r.group] = [r[name] / r.tracks for name in names]
        rest = np.abs(moved - centers).max() < REST
        centers = moved
        if rest:
            break

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("group", pa.array(_nearest(points(batch), centers) + 1, pa.int32()))

    groups = rows.mapInArrow(grouped, ", ".join(
        ["track_id string", *[f"{f} double" for f in features], "group int"]))
    profile = groups.groupBy("group").agg(F.count(F.lit(1)).alias("tracks"), *[F.avg(f).alias(f) for f in features])
    order = [r.group for r in profile.orderBy(F.desc("tracks"), "group").select("group").collect()]
    number = F.array_position(F.array(*[F.lit(g) for g in order]), F.col("group")).cast("int") if order else F.col("group")
    return (groups.select("track_id", number.alias("group_id")),
            profile.select(number.alias("group_id"), "tracks", *features))

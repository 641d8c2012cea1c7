"""Cluster vectors around centroids, exactly, scanning only doubtful vectors.

Every vector keeps two bounds: it lies no further than ``upper`` from its own
centroid and no nearer than ``lower`` to any other. While the first is smaller,
the vector stays where it is and nothing is computed for it.

When the centroids move, the bounds must loosen. The usual way takes the whole
distance that the other centroids moved. Here the members of a cluster are known
to lie in a sphere, and in the plane through a moving centroid's path and the
sphere's middle it shows how much nearer the centroid can have come to any of
them: little if it moved sideways, and less than nothing if it moved away.

Components are integers, so that distances and means are exact and every run
gives the same clusters, however the vectors are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.files import remove_own_path
from crashlens.llm.components import small_batches, staged
from crashlens.session import fresh_dir

#: Vectors kept in one row.
BLOCK_VECTORS = 4096
#: Integers up to this size have squared distances that fit 64 bits; up to the
#: second one, floating-point sums of their products are exact.
LARGEST, EXACT_FLOATS = 1 << 27, 1 << 21
#: Bounds loosen by this much more, relatively, than computed, which covers rounding.
ROUNDING = 1e-12

_BLOCKS = ("ids array<long>, vectors binary, homes binary, upper binary, lower binary, "
           "changed array<int>, sums array<long>, present array<int>, radii array<double>")


@dataclass
class Moves:
    """Where the centroids are, and what their last move does to the bounds of each cluster's members."""

    centroids: np.ndarray
    drift: np.ndarray
    loosen: np.ndarray


def nearer_by(centre: np.ndarray, radius: float, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How much nearer each moved centroid can have come to any point of a sphere, at most.

    Seen from the middle of its path, a centroid that moved by ``d`` comes nearer
    to a point by no more than ``d`` times the cosine of the angle between the
    path and the point. The sphere's point with the smallest angle counts. A
    negative result says how much further away the centroid is, at least.
    """
    path = after - before
    length = np.sqrt((path * path).sum(axis=1))
    sight = centre - (before + after) / 2
    far = np.sqrt((sight * sight).sum(axis=1))
    outside = (far > radius) & (length > 0)
    far, safe = np.where(outside, far, 1.0), np.where(outside, length, 1.0)
    angle = np.arccos(np.clip((sight * path).sum(axis=1) / (far * safe), -1, 1))
    cosine = np.cos(np.maximum(angle - np.arcsin(np.clip(radius / far, 0, 1)), 0))
    nearest = np.maximum(far - radius, 0)
    away = cosine * nearest / np.sqrt(nearest**2 + safe**2 / 4)
    return np.where(outside, length * np.where(cosine < 0, away, cosine), length)


def plan_moves(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> Moves:
    """The effect of moving the centroids of clusters with these radii."""
    old, new = before.astype(np.float64), after.astype(np.float64)
    loosen = np.zeros(len(old))
    for own in range(len(old) if len(old) > 1 else 0):
        others = np.arange(len(old)) != own
        loosen[own] = nearer_by(old[own], radii[own], old[others], new[others]).max()
    return Moves(after, np.sqrt(((new - old) ** 2).sum(axis=1)), loosen)


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid, exactly."""
    largest = max(int(np.abs(part).max()) if part.size else 0 for part in (vectors, centroids))
    x, c = (part.astype(np.float64 if largest <= EXACT_FLOATS else np.int64) for part in (vectors, centroids))
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _own_squares(vectors: np.ndarray, centroids: np.ndarray, homes: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to its own centroid, exactly."""
    apart = vectors.astype(np.int64) - centroids[homes]
    return (apart * apart).sum(axis=1)


def assign(vectors: np.ndarray, homes: np.ndarray, upper: np.ndarray, lower: np.ndarray,
           moves: Moves) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equally near ones) and its new bounds."""
    homes = homes.copy()
    upper = (upper + moves.drift[homes]) * (1 + ROUNDING)
    lower = lower * (1 - ROUNDING) - moves.loosen[homes] - ROUNDING * np.abs(moves.loosen[homes])
    doubtful = np.flatnonzero(~(upper < lower))
    known = doubtful[np.isfinite(upper[doubtful])]
    upper[known] = np.sqrt(_own_squares(vectors[known], moves.centroids, homes[known])) * (1 + ROUNDING)
    doubtful = doubtful[~(upper[doubtful] < lower[doubtful])]
    if len(doubtful):
        squares = _squares(vectors[doubtful], moves.centroids)
        rows, nearest = np.arange(len(doubtful)), squares.argmin(axis=1)
        homes[doubtful], upper[doubtful] = nearest, np.sqrt(squares[rows, nearest]) * (1 + ROUNDING)
        others = squares.astype(np.float64)
        others[rows, nearest] = np.inf
        lower[doubtful] = np.sqrt(others.min(axis=1)) * (1 - ROUNDING)
    return homes, upper, lower


def _new_blocks(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple]:
    """Vectors in blocks, not yet in any cluster."""
    ids, parts, count = [], [], 0

    def block() -> tuple:
        return (ids, np.concatenate(parts), np.zeros(count, dtype=np.int32), np.full(count, np.inf), np.zeros(count))

    for batch in batches:
        ids = ids + batch.column("id").to_pylist()
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
        parts.append(values.astype(np.int32).reshape(-1, components))
        count += batch.num_rows
        if count >= BLOCK_VECTORS:
            yield block()
            ids, parts, count = [], [], 0
    if count:
        yield block()


def _stored_blocks(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in ("ids", "vectors", "homes", "upper", "lower")}
            yield (row["ids"].values, np.frombuffer(row["vectors"].as_buffer(), np.int32).reshape(-1, components),
                   *(np.frombuffer(row[name].as_buffer(), kind) for name, kind in
                     (("homes", np.int32), ("upper", np.float64), ("lower", np.float64))))


def _changes(vectors: np.ndarray, before: np.ndarray | None, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clusters that won or lost vectors, and the change of each one's sums and size."""
    moved = np.arange(len(homes)) if before is None else np.flatnonzero(before != homes)
    sized = np.concatenate([vectors[moved].astype(np.int64), np.ones((len(moved), 1), dtype=np.int64)], axis=1)
    left = homes[:0] if before is None else before[moved]
    changed, place = np.unique(np.concatenate([homes[moved], left]), return_inverse=True)
    sums = np.zeros((len(changed), vectors.shape[1] + 1), dtype=np.int64)
    np.add.at(sums, place[: len(moved)], sized)
    np.subtract.at(sums, place[len(moved):], sized[: len(left)])
    return changed, sums


def _work(blocks: Iterator[tuple], moves: Moves, fresh: bool) -> Iterator[pa.RecordBatch]:
    for ids, vectors, before, upper, lower in blocks:
        homes, upper, lower = assign(vectors, before, upper, lower, moves)
        changed, sums = _changes(vectors, None if fresh else before, homes)
        present, place = np.unique(homes, return_inverse=True)
        radii = np.zeros(len(present))
        np.maximum.at(radii, place, upper)
        yield pa.RecordBatch.from_arrays([
            pa.array([ids], pa.list_(pa.int64())), *(pa.array([part.tobytes()], pa.binary()) for part in
                                                     (vectors, homes.astype(np.int32), upper, lower)),
            pa.array([changed], pa.list_(pa.int32())), pa.array([sums.ravel()], pa.list_(pa.int64())),
            pa.array([present], pa.list_(pa.int32())), pa.array([radii], pa.list_(pa.float64()))],
            ["ids", "vectors", "homes", "upper", "lower", "changed", "sums", "present", "radii"])


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64,
                    scale: int = 256, seed: str = "2", key: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The nearest of ``clusters`` centroids for every vector, after ``rounds`` rounds of moving them.

    A component ``x`` counts as the integer ``floor(scale * x)``. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:key``. In each
    round every vector joins its nearest centroid (the smaller number of equally
    near ones), and each centroid moves to the floored mean of its vectors; one
    without vectors stays. At the end the vectors are assigned once more.

    Returns rows of ``key`` (an integer column), ``cluster`` and ``distance``
    (squared), and the centroids as an array of one row each. Vectors that are
    null, of another length, or with a component that is null, not finite or
    beyond 2**27 after scaling take no part. With fewer vectors than centroids,
    each vector begins one. Repeated rows and null keys stay as they are; an
    empty table gives no rows and no centroids.

    A round reads and writes the vectors once, in blocks, and the driver gets
    one sum for each component of a centroid. Earlier rounds' files are removed.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where(F.size(vector) == components).where(F.forall(
        F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))).select(
        F.col(key).cast("long").alias("id"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "id", "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, components)
    if not len(centroids):
        return spark.createDataFrame([], f"`{key}` long, cluster int, distance long"), centroids

    width = components + 1
    moves = Moves(centroids, np.zeros(len(centroids)), np.zeros(len(centroids)))
    sums, blocks = np.zeros((len(centroids), width), dtype=object), None
    folder = None
    for _ in range(rounds):
        last, now = blocks, moves
        if last is None:
            work = kept.mapInArrow(lambda rows, now=now: _work(_new_blocks(rows, components), now, True), _BLOCKS)
        else:
            work = last.mapInArrow(lambda rows, now=now: _work(_stored_blocks(rows, components), now, False), _BLOCKS)
        folder, old_folder = fresh_dir(spark, "clusters"), folder
        with small_batches(spark):
            work.write.parquet(folder)
        blocks = spark.read.schema(_BLOCKS).parquet(folder)
        if old_folder:
            remove_own_path(spark, old_folder)
        changes = blocks.select("changed", F.posexplode("sums").alias("at", "value")).groupBy(
            F.col("changed")[F.floor(F.col("at") / width).cast("int")].alias("cluster"),
            (F.col("at") % width).alias("part")).agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value"))
        for row in changes.collect():
            sums[row["cluster"], row["part"]] += int(row["value"])
        radii = np.zeros(len(centroids))
        for row in blocks.select(F.explode(F.arrays_zip("present", "radii")).alias("r")).groupBy(
                F.col("r.present").alias("cluster")).agg(F.max("r.radii").alias("radius")).collect():
            radii[row["cluster"]] = row["radius"]
        after = [[part // row[-1] for part in row[:-1]] if row[-1] else old.tolist()
                 for row, old in zip(sums, moves.centroids, strict=True)]
        moves = plan_moves(moves.centroids, np.array(after, dtype=np.int64), radii)

    source, read = (kept, _new_blocks) if blocks is None else (blocks, _stored_blocks)

    def finish(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points, homes, upper, lower in read(rows, components):
            homes, _, _ = assign(points, homes, upper, lower, moves)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(homes, pa.int32()),
                 pa.array(_own_squares(points, moves.centroids, homes))], [key, "cluster", "distance"])

    return staged(spark, source.mapInArrow(finish, f"`{key}` long, cluster int, distance long"),
                  "members"), moves.centroids

"""Find all pairs of similar embeddings by tiles that stop early.

Vectors are turned to principal axes, so that the first few coordinates carry most of their
length, and dealt into tiles along the first axis. Two tiles meet only if vectors in them
can be similar at all. Within a pair of tiles the products of the leading coordinates are
summed first; the rest of a product is at most the product of the lengths that remain, so
pairs that cannot reach the threshold any more are dropped after each step. What is left is
compared in double precision on the original vectors.

The axes and tile bounds come from a bounded sample and only steer the work: no pair is
missed whatever they are. Equal vectors are compared once. A task reports a count of links
for each vector and one link to its group, so large groups of near copies stay small.

Defined cases: vectors that are NULL, empty, zero or hold NULL or non-finite components
have no links; vectors of different lengths are not linked. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.operators.components import connected_components
from stakelens.session import ensure_checkpoint_dir

LEAST_COSINE = 0.95
#: Vectors in one tile, and sampled vectors for axes and tile bounds.
TILE_VECTORS, SAMPLE_VECTORS = 4096, 16384
#: Coordinates added in each step, and vectors compared with a tile at once.
_STEP, _ROWS = 16, 256
#: Rounding that the early bounds allow for.
_SLACK = 1e-9


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _axes(sample: np.ndarray) -> np.ndarray:
    """Principal axes as columns, the longest first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def similar_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs of unit vectors with at least this cosine; i < j if ``same``."""
    a, b = left @ axes, right @ axes
    remain = lambda x: np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1])
    rest_a, rest_b = remain(a), remain(b)
    out_i, out_j = [], []
    for at in range(0, len(a), _ROWS):
        block, begin = a[at : at + _ROWS], at + 1 if same else 0
        if begin >= len(b):
            break
        total = block[:, :_STEP] @ b[begin:, :_STEP].T
        bound = total + (np.outer(rest_a[at : at + _ROWS, _STEP], rest_b[begin:, _STEP]) if a.shape[1] > _STEP else 0)
        i, j = np.nonzero(bound >= least - _SLACK)
        total, i, j = total[i, j], i + at, j + begin
        if same:
            total, i, j = total[i < j], i[i < j], j[i < j]
        for k in range(_STEP, a.shape[1], _STEP):
            total = total + np.einsum("ij,ij->i", a[i, k : k + _STEP], b[j, k : k + _STEP])
            if k + _STEP < a.shape[1]:
                live = total + rest_a[i, k + _STEP] * rest_b[j, k + _STEP] >= least - _SLACK
                total, i, j = total[live], i[live], j[live]
        near = total >= least - _SLACK
        i, j = i[near], j[near]
        exact = np.einsum("ij,ij->i", left[i], right[j]) >= least
        out_i.append(i[exact])
        out_j.append(j[exact])
    return np.concatenate(out_i or [np.empty(0, np.int64)]), np.concatenate(out_j or [np.empty(0, np.int64)])


def _groups(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest place that each place is connected with."""
    label = np.arange(size)
    while len(i):
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for ends in (i, j, label[i], label[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _compare_tiles(axes: dict[int, np.ndarray], least: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        names, copies, tile = (table[c].to_numpy() for c in ("node", "copies", "tile"))
        vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(names), -1)
        units = _units(vectors)
        first = tile == table["low"][0].as_py()
        same = bool(first.all()) and table["low"][0].as_py() == table["high"][0].as_py()
        a, b = np.flatnonzero(first), np.arange(len(names)) if same else np.flatnonzero(~first)
        i, j = similar_pairs(units[a], units[b], axes[vectors.shape[1]], least, same)
        i, j = a[i], b[j]
        links = np.bincount(i, copies[j], minlength=len(names)) + np.bincount(j, copies[i], minlength=len(names))
        group = _groups(len(names), i, j)
        some = links > 0
        return pa.table({"node": names[some], "links": links[some].astype(np.int64), "root": names[group[some]]})

    return compare


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)``: how many other vectors reach the cosine ``least``
    with each one, and the smallest ``vec_id`` connected with it over such links."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = sound.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()

    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).select("embedding").toArrow()["embedding"]
    by_size: dict[int, list] = {}
    for v in sample:
        by_size.setdefault(len(v), []).append(v.values.to_numpy(zero_copy_only=False))
    for r in distinct.select(F.size("embedding").alias("n")).distinct().collect():
        by_size.setdefault(r.n, [np.ones(r.n)])
    axes = {n: _axes(_units(np.stack(v))) for n, v in by_size.items()}

    # Tiles hold about equal numbers of vectors; ``reach`` is the farthest that similar unit
    # vectors can be apart along any axis.
    count, reach = distinct.count(), float(np.sqrt(2 - 2 * least)) + _SLACK
    cuts = {n: np.unique(np.quantile(_units(np.stack(v)) @ axes[n][:, 0], np.linspace(0, 1, 1 + count // TILE_VECTORS)[1:-1])) for n, v in by_size.items()}

    def place(batches):
        for batch in batches:
            tiles, lows, highs = [], [], []
            for v in batch.column("embedding"):
                v = _units(v.values.to_numpy(zero_copy_only=False)[None])[0]
                cut, along = cuts[len(v)], float(v @ axes[len(v)][:, 0])
                tile = int(np.searchsorted(cut, along))
                # A tile meets each tile that begins within reach of its end.
                near = [t for t in range(len(cut) + 1) if (t <= tile or cut[t - 1] - (cut[tile] if tile < len(cut) else 1) <= reach) and (t >= tile or (cut[tile - 1]) - cut[t] <= reach)]
                tiles.append(tile)
                lows.append([min(tile, t) for t in near])
                highs.append([max(tile, t) for t in near])
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tiles, pa.int32()), pa.array(lows, lists), pa.array(highs, lists)], [*batch.schema.names, "tile", "lows", "highs"])

    placed = distinct.mapInArrow(place, "embedding array<double>, node long, copies long, tile int, lows array<int>, highs array<int>")
    meets = placed.select("embedding", "node", "copies", "tile", F.size("embedding").alias("n"), F.explode(F.arrays_zip("lows", "highs")).alias("pair"))
    meets = meets.select("embedding", "node", "copies", "tile", "n", F.col("pair.lows").alias("low"), F.col("pair.highs").alias("high"))
    found = meets.groupBy("n", "low", "high").applyInArrow(_compare_tiles(axes, least), "node long, links long, root long").checkpoint()

    known = connected_components(found, "node", "root").withColumnRenamed("component", "component_id")
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).join(known, "node")
    nodes = distinct.join(counts, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id")
    )
    return rows.join(nodes, "embedding", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))

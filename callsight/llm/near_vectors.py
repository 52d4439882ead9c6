"""Near copies among embeddings, found through the E8 lattice and verified by cosine.

Several tables of random projections take each unit vector to eight dimensions, where its
lattice cell and the neighbouring cells nearest to it are looked up. Vectors that meet in
a cell are compared exactly. All comparing is done in blocks of bounded size, so a cell or
a group that holds many vectors is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.llm.lattice import DIM, nearby_points
from callsight.llm.tables import limit_batches, runs_of_equal
from callsight.operators.components import connected_components
from callsight.sinks import store_and_read

BLOCK = 1000


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit array<double>) of the vectors that have a direction.

    Null vectors, those of length zero and those with null or non-finite components are left out. Rows that
    share a vec_id count as one vector, the smallest.
    """
    limit_batches(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = [], []
            for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = np.array([np.nan]) if values.as_py() is None else values.values.to_numpy(zero_copy_only=False).astype(float)
                top = np.abs(v).max(initial=0.0)
                if key is not None and np.isfinite(top) and top > 0:
                    v = v / top  # keeps the squares of very large or small values in range
                    ids.append(key)
                    units.append(v / np.sqrt(v @ v))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "unit"])

    found = vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, unit array<double>")
    return found.groupBy("vec_id").agg(F.min("unit").alias("unit"))


def lattice_cells(units: DataFrame, tables: int, probes: int, scale: float, seed: int) -> DataFrame:
    """(place, vec_id): the cells each vector is looked up in, its own and ``probes`` neighbours per table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mix = np.random.default_rng(seed).integers(1, 1 << 62, DIM + 2) * 2 + 1
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            ids = batch.column(0).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = batch.column(1).take(pa.array(rows)).values.to_numpy().reshape(len(rows), size)
                draw = np.random.default_rng([seed, int(size)])
                for table in range(tables):
                    onto = draw.normal(size=(size, DIM)) * scale  # spreads unit vectors alike in any dimension
                    points = (2 * nearby_points(x @ onto, probes)).astype(np.int64)
                    place = points @ mix[:DIM] + np.array([table, size]) @ mix[DIM:]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place.ravel()), pa.array(np.repeat(ids[rows], place.shape[1]))], ["place", "vec_id"])

    return units.mapInArrow(run, "place long, vec_id long")


def compare_within(groups: DataFrame, units: DataFrame, cosine: float) -> DataFrame:
    """Compare all vectors that share a place: (vec_id, n_links, linked).

    Members of a place are dealt into blocks of about BLOCK; each pair of blocks is one
    step of work and gives at most one row per vector in it: the number of links it found, and
    the smallest vector that links within the step reach.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy("place")) / BLOCK).cast("int")
    dealt = (
        groups.withColumn("parts", parts)
        .withColumn("n", F.count("*").over(Window.partitionBy("place"))).where("n > 1")
        .withColumn("own", F.expr("cast(pmod(xxhash64(vec_id), parts) as int)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("place", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "vec_id")
    )
    steps = dealt.join(units, "vec_id").select("place", "a", "b", "own", "vec_id", "unit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in runs_of_equal(batches, 3):
            own, ids = step.column(3).to_numpy(), step.column(4).to_numpy()
            if len(ids) < 2:
                continue
            lists = step.column(5).combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            if (sizes != sizes[0]).any():
                continue  # places are made per dimension, so this is a chance meeting
            x = lists.flatten().to_numpy().reshape(len(ids), sizes[0])
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            if step.column(1)[0] != step.column(2)[0]:
                linked &= own[:, None] != own
            n = linked.sum(axis=1)
            some = np.flatnonzero(n)
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(n[some]), pa.array(_lowest_reached(linked, ids)[some])],
                    ["vec_id", "n_links", "linked"])

    return steps.repartition("place", "a", "b").sortWithinPartitions("place", "a", "b").mapInArrow(
        run, "vec_id long, n_links long, linked long")


def _lowest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that links reach from each row, itself included."""
    low = ids.copy()
    while True:
        around = np.where(linked, low, np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(low, around)
        if (new == low).all():
            return low
        low = new


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95, tables: int = 8, probes: int = 4,
                       scale: float = 1.125, seed: int = 7) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    ``n_links`` counts the other vectors with a cosine of ``cosine`` or more in the same group,
    ``component_id`` is the smallest vec_id that links reach, and ``kept`` marks it. Vectors
    without a direction link with nothing. The default tables find 99% of the pairs
    whose cosine is just 0.95, and nearly all above; groups are then compared in full.
    """
    units = store_and_read(unit_vectors(vectors), "unit-vectors")
    met = compare_within(lattice_cells(units, tables, probes, scale, seed).distinct(), units, cosine)
    groups = store_and_read(connected_components(met.select("vec_id", "linked")), "vector-groups")
    links = compare_within(groups.select(F.col("component").alias("place"), F.col("node").alias("vec_id")), units, cosine)
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = groups.withColumnRenamed("node", "vec_id").join(counts, "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))

"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors of cosine c lie at squared distance 2 - 2c. The space is rotated and
split into blocks of few dimensions. The squared distance is the sum of those in the
blocks, so in one block at least it stays within an even share. Each block is
therefore joined by range: vectors are put in the order of its leading coordinate, along which
the sample's spread most, and a strip of them is only compared with those no further from it than
the largest distance allowed there. Pairs within a block's share are candidates; the cosine of
each is then computed exactly.

The vectors are dealt to tiles, which are written once. A task compares two tiles in all blocks,
so the disk used grows with the vectors, not with the pairs of tiles.

Every near pair is found, and each by one block only: the first that admits it. Pairs are not
written out, since a group's pairs grow with the square of its size: a task returns how many
each vector has, and the smallest vector that the task's pairs connect it to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.components import connected_components
from mercato.session import materialize

BLOCKS = 4
# Vectors that fit the rotation, at most.
SAMPLE = 4_000
# Vectors that one task compares with as many others.
TILE_ROWS = 8_192
ROWS_AT_ONCE = 1_024
_LINKS = "vec_id long, n_links long, least long"


def fit_rotation(sample: np.ndarray, blocks: int) -> np.ndarray:
    """An orthogonal matrix whose columns are the sample's principal directions, dealt to the blocks in turn."""
    directions = np.linalg.eigh(np.cov(sample, rowvar=False))[1][:, ::-1] if len(sample) > 1 else np.eye(sample.shape[1])
    return np.ascontiguousarray(directions[:, [d for b in range(blocks) for d in range(b, directions.shape[1], blocks)]])


def _block_edges(dimensions: int, blocks: int) -> list[int]:
    return [0, *np.cumsum([len(range(b, dimensions, blocks)) for b in range(blocks)]).tolist()]


def unit_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """(``vec_id``, ``unit``: its doubles as bytes) of the vectors of one length that have a direction.

    Zero vectors and those with NULL or non-finite components have none.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)
            largest = np.abs(values).max(axis=1, initial=0)
            directed = largest > 0
            # Dividing by the largest component first keeps squares of very large and very small numbers in range.
            values = values[directed] / largest[directed, None]
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            unit = values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None] + 0.0
            yield pa.record_batch({"vec_id": batch["vec_id"].filter(pa.array(directed)), "unit": pa.array([row.tobytes() for row in unit], pa.binary())})

    doubles = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    return doubles.where((F.size("embedding") == dimensions) & sound).mapInArrow(scaled, "vec_id long, unit binary")


class LinkedVectors:
    """Counts the links of some vectors and keeps the components that they make, from batches of pairs."""

    def __init__(self, ids: np.ndarray) -> None:
        self.ids, self.place = np.unique(ids, return_inverse=True)
        self.links = np.zeros(len(self.ids), np.int64)
        self.least = np.arange(len(self.ids))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Adds links between vectors, given by their places in ``ids`` as passed."""
        a, b = self.place[a], self.place[b]
        self.links += np.bincount(a, minlength=len(self.ids)) + np.bincount(b, minlength=len(self.ids))
        while True:
            a, b = self.least[a], self.least[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            self.least[np.maximum(a, b)] = np.minimum(a, b)
            while (self.least[self.least] != self.least).any():
                self.least = self.least[self.least]

    def rows(self) -> pd.DataFrame:
        linked = self.links > 0
        return pd.DataFrame({"vec_id": self.ids[linked], "n_links": self.links[linked], "least": self.ids[self.least[linked]]})


def near_links(vectors: DataFrame, cosine: float = 0.9, blocks: int = BLOCKS) -> DataFrame:
    """(``vec_id``, ``n_links``, ``least``): parts of each vector's links at the given cosine or above, from several tasks.

    The parts' ``n_links`` add up to the vector's, and all ``least`` together connect what the links connect.
    ``vectors`` has ``vec_id`` and ``embedding``. Repeated rows count once. Different vectors
    under one id are linked to others each, but not to each other. Only vectors of one length are
    compared with each other.
    """
    links = vectors.sparkSession.createDataFrame([], _LINKS)
    for length, count in vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding")).count().collect():
        links = links.union(_links_of_length(vectors, length, count, cosine, min(blocks, length)))
    return links


def _tiles(units: DataFrame, count: int) -> DataFrame:
    """(``tile``, ``ids``, ``units``): the vectors, each in one tile, packed as bytes."""
    most = TILE_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = -(-len(batch) // -(-len(batch) // most)) if len(batch) else 1
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                packed = part["vec_id"].to_numpy(zero_copy_only=False).tobytes(), b"".join(part["unit"].to_pylist())
                yield pa.record_batch({"ids": pa.array([packed[0]], pa.binary()), "units": pa.array([packed[1]], pa.binary())})

    dealt = units.where("vec_id IS NOT NULL").repartition(-(-count // most), "vec_id").distinct()
    return materialize(dealt.mapInArrow(pack, "ids binary, units binary").withColumn("tile", F.monotonically_increasing_id()))


def _links_of_length(vectors: DataFrame, dimensions: int, count: int, cosine: float, blocks: int) -> DataFrame:
    # A bounded number of vectors, chosen by a hash of their ids.
    sample = unit_vectors(vectors.where(F.size("embedding") == dimensions).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE), dimensions)
    rotation = fit_rotation(np.frombuffer(b"".join(r.unit for r in sample.collect()), float).reshape(-1, dimensions), blocks)
    edges = _block_edges(dimensions, blocks)
    budget = (2 - 2 * cosine) / blocks + 1e-12
    width = math.sqrt(budget) * (1 + 1e-9) + 1e-6  # loose, in single precision

    def candidates(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the vectors that are within a block's share of each other, given that block's coordinates."""
        x_order, y_order = np.argsort(x[:, 0]), np.argsort(y[:, 0])
        x, y = x[x_order], y[y_order]
        y_norm = np.einsum("ij,ij->i", y, y)
        for at in range(0, len(x), ROWS_AT_ONCE):
            strip = x[at : at + ROWS_AT_ONCE]
            start, end = np.searchsorted(y[:, 0], [strip[0, 0] - width, strip[-1, 0] + width])
            # Half the squared distance, without the part that all of a row share.
            apart = strip @ y[start:end].T
            apart -= y_norm[start:end] / 2
            i, j = np.nonzero(apart >= (np.einsum("ij,ij->i", strip, strip)[:, None] - budget - 1e-4) / 2)
            for k in range(0, len(i), 100_000):
                yield x_order[i[k : k + 100_000] + at], y_order[j[k : k + 100_000] + start]

    def verified(x: np.ndarray, y: np.ndarray, block: int) -> np.ndarray:
        """Which candidates, given row by row, are near pairs that no earlier block admits."""
        near = np.einsum("ij,ij->i", x, y) >= cosine
        shares = np.add.reduceat(((x[near] - y[near]) @ rotation) ** 2, edges[:-1], axis=1)
        near[near] = (shares <= budget).argmax(1) == block
        return near

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            x_ids, y_ids = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["other_ids"], np.int64)
            x, y = (np.frombuffer(pair[side], float).reshape(-1, dimensions) for side in ("units", "other_units"))
            x_turned, y_turned = (x @ rotation).astype(np.float32), (y @ rotation).astype(np.float32)
            linked = LinkedVectors(np.concatenate([x_ids, y_ids]))
            for block in range(blocks):
                axes = slice(edges[block], edges[block + 1])
                for i, j in candidates(x_turned[:, axes], y_turned[:, axes]):
                    # Within a tile every pair turns up twice.
                    apart = x_ids[i] < y_ids[j] if pair["tile"] == pair["other"] else x_ids[i] != y_ids[j]
                    i, j = i[apart], j[apart]
                    near = verified(x[i], y[j], block)
                    linked.add(i[near], j[near] + len(x))
            yield pa.RecordBatch.from_pandas(linked.rows(), preserve_index=False)

    tiles = _tiles(unit_vectors(vectors, dimensions), count)
    others = tiles.select(F.col("tile").alias("other"), F.col("ids").alias("other_ids"), F.col("units").alias("other_units"))
    # Each task reads the tiles that it compares from where they were written once; none are copied to disk.
    return tiles.join(others.hint("shuffle_replicate_nl"), F.col("tile") <= F.col("other")).mapInArrow(compare, _LINKS)


def near_embeddings(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Each vector's links and component: (``vec_id``, ``n_links``, ``component_id``, ``kept``).

    Vectors link at the given cosine or above. Those without a direction (see
    ``valid_vectors``) link with nothing. ``component_id`` is the smallest reachable
    ``vec_id``, and ``kept`` marks the vectors that bear their component's name.
    """
    links = materialize(near_links(vectors, cosine))
    degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = connected_components(links.select(F.col("least").alias("a"), F.col("vec_id").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(degrees, "vec_id", "left")
        .join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings at cosine 0.9."""
    return near_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 0.9)

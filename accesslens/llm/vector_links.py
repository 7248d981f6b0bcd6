"""Near-duplicate vectors of a label, found by spherical-cap filters.

Filter directions form a structured product code: a vector, turned at random,
is cut into blocks, each block has its own few random codewords, and every
combination of one codeword per block is a direction.  List decoding finds all
directions whose inner product with a vector exceeds its limit, block by block,
dropping combinations that can no longer reach it.  Vectors of one label that
exceed their limits for a common direction are compared exactly.  The limit
lies a fixed margin below the vector's best direction: with one limit for all,
a group far from every direction would be missed as a whole.

Equal vectors are one node with a count.  A direction shared by many vectors
is worked off in pairs of bounded blocks, and each task returns a row per
vector, never a row per pair.

Defined results: a vector that is null, empty or zero, or holds null or
non-finite components, links with nothing; so does one without a label.
Vectors of different length never link.  Rows that share a ``vec_id`` are one
vector each, and share its component if they link with anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.components import components
from accesslens.llm.storage import sorted_groups, stored
from accesslens.sources.tables import read_table

SIMILARITY = 0.98
BLOCKS, CODEWORDS, SEED = 4, 32, 11
#: The margin, in standard deviations of how far linked vectors differ along a random direction.
#: More finds more links and costs more.
MARGIN = 1.8
#: Vectors of fewer dimensions share one direction, as caps cannot tell them apart.
LEAST_DIMENSIONS = 16
#: Vectors in a block of a direction's members.
BLOCK = 512


class Directions:
    """The product code for vectors of ``n`` dimensions."""

    def __init__(self, n: int):
        rng = np.random.default_rng(SEED)
        self.turn = np.linalg.qr(rng.normal(size=(n, n)))[0]
        self.cuts = np.linspace(0, n, BLOCKS + 1).astype(int)
        self.codes = [rng.normal(size=(b - a, CODEWORDS)) for a, b in zip(self.cuts[:-1], self.cuts[1:])]
        self.codes = [c / np.linalg.norm(c, axis=0) / np.sqrt(BLOCKS) for c in self.codes]
        self.margin = MARGIN * np.sqrt((1 - SIMILARITY ** 2) / n)

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and direction of every inner product above the row's limit, by row and direction."""
        turned = unit @ self.turn
        products = [turned[:, a:b] @ c for a, b, c in zip(self.cuts[:-1], self.cuts[1:], self.codes)]
        rest = np.cumsum([p.max(axis=1) for p in products[::-1]], axis=0)[::-1]
        limit = rest[0] - self.margin
        row, code, total = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.zeros(len(unit))
        for k, product in enumerate(products):
            sums = total[:, None] + product[row]
            reach = rest[k + 1][row] if k + 1 < BLOCKS else np.zeros(len(row))
            at, word = np.nonzero(sums + reach[:, None] > limit[row][:, None])
            row, code, total = row[at], code[at] * CODEWORDS + word, sums[at, word]
        return row, code


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the ``vector`` as doubles in bytes, null if it links with nothing."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for x, label in zip(batch.column("embedding"), batch.column("label").is_valid().to_pylist()):
                x = x.values if label and x.is_valid and not x.values.null_count else None
                x = x.to_numpy(zero_copy_only=False).astype(np.float64) if x is not None else np.zeros(0)
                size = np.sqrt((x * x).sum()) if np.isfinite(x).all() else 0.0
                values.append((x + 0.0).tobytes() if 0 < size < np.inf else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(values, pa.binary())],
                                             ["vec_id", "label", "vector"])

    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    return stored(vectors.mapInArrow(convert, "vec_id long, label long, vector binary"), "vectors")


def _unit(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = np.frombuffer(b"".join(values.to_pylist()), np.float64).reshape(len(values), -1)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _with_directions(nodes: DataFrame) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, Directions] = {}
        for batch in batches:
            lengths = np.array([len(x) // 8 for x in batch.column("vector").to_pylist()], np.int64)
            for n in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == n))
                for at in range(0, len(own), 1000):
                    part = own.slice(at, 1000)
                    if n < LEAST_DIMENSIONS:
                        row, code = np.arange(len(part)), np.zeros(len(part), np.int64)
                    else:
                        row, code = codes.setdefault(n, Directions(n)).decode(_unit(part.column("vector")))
                    # The length is part of the direction, as vectors of other lengths have nothing to do with it.
                    lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32), pa.array(code + (n << 32)))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "directions"])

    return stored(nodes.mapInArrow(decode, "node long, label long, vector binary, copies long, directions array<long>"), "vector-directions")


def _first_common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    return np.array([np.intersect1d(x, y, assume_unique=True)[0] for x, y in zip(a, b)], np.int64)


def _least_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member that links lead to, for each of ``n`` members."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, i, least[j])
        np.minimum.at(new, j, least[i])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _links(nodes: DataFrame) -> DataFrame:
    """Per node and block: ``links``, the vectors it links with there, and ``other``, a node it is connected to."""
    members = nodes.select("node", "label", F.explode("directions").alias("direction"))
    crowded = stored(members.groupBy("label", "direction").agg(F.count("*").alias("n")).filter("n > 1"), "vector-crowded")
    members = members.join(crowded, ["label", "direction"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("long"))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = stored(members.select("node", "direction", F.least("block", "other").alias("low"),
                                 F.greatest("block", "other").alias("high"), "block"), "vector-members").join(nodes, "node")
    order = ["label", "direction", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, order):
            if len(group) < 2:
                continue
            unit, block, ids = _unit(group["vector"]), group["block"].to_numpy(), group["node"].to_numpy()
            i, j = np.nonzero(np.triu(unit @ unit.T >= SIMILARITY, 1))
            if group["low"][0].as_py() != group["high"][0].as_py():
                apart = block[i] != block[j]
                i, j = i[apart], j[apart]
            if not len(i):
                continue
            # A pair counts in the first direction that its vectors share.
            shared = [x.values.to_numpy() for x in group["directions"].combine_chunks()]
            first = _first_common([shared[x] for x in i], [shared[x] for x in j]) == group["direction"][0].as_py()
            i, j = i[first], j[first]
            copies = group["copies"].to_numpy()
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            own = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"node": ids[own], "links": links[own].astype(np.int64),
                                              "other": ids[_least_reachable(len(ids), i, j)][own]})

    return stored(rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "node long, links long, other long"), "vector-links")


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) for every row of ``vec_id``, ``embedding`` and ``label``.

    ``n_links`` counts the other vectors of the label with a cosine of at least
    0.98, ``component_id`` is the smallest ``vec_id`` that links lead to, and
    only the vector of that id is kept.
    """
    vectors = _usable(vectors)
    nodes = _with_directions(vectors.filter("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).select("node", "label", "vector", "copies"))
    found = _links(nodes)
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "member")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = stored(nodes.select("node", "label", "vector", "copies").join(counts, "node", "left")
                    .join(groups, F.col("node") == F.col("member"), "left").select(
                        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")), "vector-components")
    own = F.coalesce("component_id", "vec_id")
    return vectors.join(result, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), own.alias("component_id"),
        (F.col("vec_id") == own).alias("kept"))


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates in the ``embeddings`` table."""
    return linked_vectors(read_table(spark, base, "embeddings"))

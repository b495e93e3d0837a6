"""Short codes for vectors: each of their parts becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors by rounds of assignment and
averaging, in integers, so every run gives the same codes however the rows
are dealt.  Blocks of vectors are planted once as metric trees
(:mod:`hirelake.llm.anchor_trees`) and stored; each round then adds up the
balls and points of every entry inside the tasks, and only these sums, a
fixed number of rows per task, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from hirelake.llm.anchor_trees import Forest, encode, entry_sums, plant
from hirelake.llm.common import read_spread
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import ship_package
from hirelake.sources.tables import stored

SCALE = 4096
# Components reach this far, so that squared distances of long vectors still fit into 64 bits.
FARTHEST = 1 << 25
VECTORS_PER_TREE = 4096
LABELS_TO_BROADCAST = 100_000


@dataclass(frozen=True)
class CodedVectors:
    """``vectors`` has the kept columns, ``code`` and ``error``; ``codebooks`` is parts x entries x components."""

    vectors: DataFrame
    codebooks: np.ndarray

    @property
    def checksum(self) -> str:
        """SHA-256 of all components of the codebooks, in order."""
        return sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode("ascii")).hexdigest()


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _whole_numbers(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as a matrix of scaled integers; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width), dtype=np.int64)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    matrix[np.arange(width) < lengths[:, None]] = np.clip(values, -FARTHEST, FARTHEST)
    return matrix


def _planted(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """``(rows, forest)``: blocks of vectors as trees, with the kept columns of each vector."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= VECTORS_PER_TREE:
                yield pa.Table.from_batches(waiting)
                waiting, held = [], 0
        if held:
            yield pa.Table.from_batches(waiting)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            for batch in table.combine_chunks().to_batches(max_chunksize=2 * VECTORS_PER_TREE):
                forest = plant(_whole_numbers(batch["vector"], width), parts)
                rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["row"])
                yield pa.RecordBatch.from_arrays([rows, pa.array([forest.to_bytes()])], ["rows", "forest"])

    schema = StructType().add("rows", ArrayType(vectors.schema["row"].dataType)).add("forest", BinaryType())
    return stored(vectors.mapInArrow(grow, schema), "vector-trees")


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; entries without any stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for forest in batch["forest"]:
                sums, counts = entry_sums(Forest.from_bytes(forest.as_py()), codebooks)
                cells[..., :width] += sums
                cells[..., width] += counts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells.size)), pa.array(cells.ravel())], ["cell", "total"])

    cells = np.zeros((parts, entries, width + 1), dtype=np.int64)
    # One row for each component of each entry, whatever the number of vectors.
    for cell, total in (trees.select("forest").mapInArrow(add_up, "cell bigint, total bigint")
                        .groupBy("cell").agg(F.sum("total")).collect()):
        cells.flat[cell] = total
    counts = cells[..., width:]
    return np.where(counts > 0, cells[..., :width] // np.maximum(counts, 1), codebooks)


def code_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (),
                 parts: int = 8, entries: int = 16, rounds: int = 6) -> CodedVectors:
    """Code all complete vectors; ``keep`` names further columns that the result has beside ``key``.

    Vectors that are null or hold null or non-finite components are left
    out.  Components are multiplied by ``SCALE`` and rounded down; beyond
    ``FARTHEST`` they count as that.  The codebooks start from the vectors
    with the smallest keys (nulls last, repeated keys by their vectors);
    with fewer vectors than ``entries`` they are shorter.  Where lengths
    differ or do not divide by ``parts``, vectors count as ending in zeros.
    ``code`` has two hex digits per part, ``error`` is the squared distance
    between a vector and its code.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.where(is_complete(F.col(f"`{vector}`"))).select(
        F.struct(*[F.col(f"`{name}`") for name in (key, *keep)]).alias("row"),
        F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = whole.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = _whole_numbers(pa.array([list(row.vector) for row in first], pa.list_(pa.float64())), width)
    codebooks = start.reshape(-1, parts, width // parts).swapaxes(0, 1).copy()
    trees = _planted(whole, parts, width)
    for _ in range(rounds if first else 0):
        codebooks = _next_codebooks(trees, codebooks)

    def write_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, forest in zip(batch["rows"], batch["forest"]):
                codes, error = encode(Forest.from_bytes(forest.as_py()), codebooks)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error)],
                    ["row", "code", "error"])

    schema = StructType().add("row", whole.schema["row"].dataType).add("code", StringType()).add("error", LongType())
    coded = trees.mapInArrow(write_codes, schema)
    return CodedVectors(coded.select("row.*", "code", "error"), codebooks)


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with its label's total error and the codebooks' checksum."""
    coded = code_vectors(read_spread(spark, folder, "embeddings"), keep=["label"])
    vectors = stored(coded.vectors, "vector-codes")
    labels = stored(vectors.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (vectors.join(broadcast_if_small(labels, LABELS_TO_BROADCAST), F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(coded.checksum).alias("codebooks_sha256")))

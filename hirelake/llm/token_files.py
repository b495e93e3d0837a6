"""A corpus as flat files of token ids that readers map into memory.

The documents are range-partitioned by key.  Each partition becomes one
``.ids`` file, all its documents' ids as little-endian unsigned integers
(two bytes each when the vocabulary allows), and one ``.docs`` file of
64-bit integers: the offsets of its documents, one more than there are
documents, and then their keys.  A manifest lists the files with the number
of ids before each, a prefix sum over the partitions, so a document's place
in the whole corpus is its file's base plus its offset.

A task writes under a name of its own, and only files of finished tasks
enter the manifest, so lost executors and repeated tasks leave no trace.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.common import read
from hirelake.llm.files import create, discard, view
from hirelake.llm.words import default_tokenizer, word_encoder
from hirelake.session import fresh_dir, ship_package

NO_KEY = -(1 << 63)
IDS_AT_ONCE = 4_000_000
_MANIFEST = "part int, file string, id_bytes int, documents bigint, ids bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the files; returns the manifest, with each file's ``base``.

    ``end_id`` closes each document.  Documents are in ascending key
    order, null keys first; a null text is empty.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = os.path.join(folder, f"part-{part:05d}-{uuid.uuid4().hex}")
        out, keys, lengths = None, [], []
        try:
            for batch in batches:
                out = out or create(name + ".ids")
                for value in batch["text"]:
                    ids = encoder.encode(value) + end
                    lengths.append(len(ids) // encoder.dtype.itemsize)
                    out.write(ids)
                keys.append(batch["key"].to_numpy(dtype=np.int64))
            if out is None:
                return
            out.close()
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
            with create(name + ".docs") as index:
                index.write(offsets.tobytes() + np.concatenate(keys).astype("<i8").tobytes())
        except BaseException:
            if out is not None:
                out.close()
                discard(name + ".ids")
                discard(name + ".docs")
            raise
        yield pd.DataFrame({"part": [part], "file": [name], "id_bytes": [encoder.dtype.itemsize],
                            "documents": [len(lengths)], "ids": [int(offsets[-1])]})

    ordered = (docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInPandas(write, _MANIFEST).write.parquet(os.path.join(folder, "written"))
    written = docs.sparkSession.read.schema(_MANIFEST).parquet(os.path.join(folder, "written"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: few enough for the single task that a running total over all rows takes.
    written.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(
        os.path.join(folder, "manifest"))
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a written corpus: part, file, id_bytes, documents, ids and base."""
    return spark.read.schema(_MANIFEST + ", base bigint").parquet(os.path.join(folder, "manifest"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``key``, ``start`` in the whole corpus, and ``ids`` as 32-bit integers.

    ``ids`` is binary, little-endian and unsigned.
    """
    ship_package(manifest.sparkSession)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                with view(row.file + ".docs") as index:
                    numbers = np.frombuffer(index.read_buffer(), dtype="<i8")
                offsets, keys = numbers[:row.documents + 1], numbers[row.documents + 1:]
                with view(row.file + ".ids") as ids:
                    at = 0
                    while at < row.documents:
                        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + IDS_AT_ONCE, side="right")) - 1)
                        ids.seek(int(offsets[at]) * row.id_bytes)
                        block = np.frombuffer(ids.read_buffer(int(offsets[to] - offsets[at]) * row.id_bytes),
                                              dtype=f"<u{row.id_bytes}").astype("<u4").tobytes()
                        cuts = (4 * (offsets[at:to + 1] - offsets[at])).tolist()
                        yield pd.DataFrame({"key": pd.array(keys[at:to], dtype="Int64").copy(),
                                            "start": row.base + offsets[at:to],
                                            "ids": [block[a:b] for a, b in zip(cuts, cuts[1:])]})
                        at = to

    files = manifest.count()
    return (manifest.repartition(max(files, 1)).mapInPandas(documents, "key bigint, start bigint, ids binary")
            .withColumn("key", F.when(F.col("key") != NO_KEY, F.col("key"))))


def token_files_job(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each one's ids."""
    manifest = write_token_files(read(spark, folder, "documents"), fresh_dir(spark, "token-files"),
                                 tokenizer or default_tokenizer(), end_id)
    return read_token_files(manifest).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

"""Token-id files: documents as ORC rows of token ids, in ascending document order.

ORC stores the ids with integer run-length encoding, splits each file into
stripes that tasks read in parallel, and keeps row indexes and a Bloom filter
on ``doc_id``, so a lookup of a few documents skips stripes and row groups
by their metadata.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.tables import running_base, text_rows
from matchflow.llm.tokenize import encoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
ENCODED_ROWS = 256


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text and write its ids, closed by ``end_id``, to ORC files under ``path``.

    A null text is an empty one: its row holds only the end id.  Files follow
    each other in ascending ``doc_id`` (null ids first, repeated ids side by
    side), and so do the rows in them.  ``part`` numbers the files in that
    order and ``part_start`` counts the ids before the row in its file.
    An empty table gives readable files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, ENCODED_ROWS):
                rows = batch.slice(i, ENCODED_ROWS)
                ids = [x + end for x in encoder(vocabulary).encode(rows.column("text").to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)),
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends - sizes), pa.array(sizes), lists],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    end = np.array([end_id], "<u4").tobytes()
    ordered = text_rows(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: doc_id, part, part_start, n_tokens and ids."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_digest(stored: DataFrame) -> DataFrame:
    """Per stored document: the ids before it in all files, their number, and a checksum of its ids.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at = lists.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("part_start"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )

    bases = running_base(stored.groupBy("part").agg(F.sum("n_tokens").alias("total")), "part", "total")
    rows = stored.select("doc_id", "part", "part_start", "ids").mapInArrow(
        digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"
    )
    return rows.join(bases, "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")

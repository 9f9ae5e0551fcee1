"""A corpus as one long array of token ids with compressed document boundaries.

The store is a Parquet table of segments in ascending ``doc_id`` order.  A segment has
the ids of some megabytes of text in one array of 2 or 4 bytes an id, and the starts of
its documents as an Elias-Fano sequence, about two bits plus a few low bits a document
instead of 64.  Spark commits the table, so a lost executor leaves no half-written part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.llm.elias_fano import EliasFano, encode
from gridledger.llm.encoding import ENCODED_BYTES, encoder
from gridledger.llm.words import chunks, texts_of

_SEGMENT = "shard int, first_token long, n_tokens long, id_bytes int, ids binary, starts binary, doc_ids binary"


def _segments(tokenizer: str, end_id: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        codec = encoder(tokenizer)
        kind = np.uint16 if max(codec.vocabulary, end_id + 1) <= 1 << 16 else np.uint32
        for batch in chunks(batches, limit=ENCODED_BYTES):
            ids, starts = codec.encode(texts_of(batch.column("text")), end_id)
            row = {
                "shard": shard,
                "first_token": first,
                "n_tokens": len(ids),
                "id_bytes": kind().itemsize,
                "ids": ids.astype(kind).tobytes(),
                "starts": encode(starts),
                "doc_ids": pa.compress(batch.column("doc_id").cast(pa.int64()).to_numpy().tobytes(), "zstd", asbytes=True),
            }
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row.values(), (pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 3))], list(row)
            )
            first += len(ids)

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Store the ids of all texts (null ones are empty), each closed by ``end_id``, at ``path``.

    Rows without a ``doc_id`` have no place in the order and are left out; rows that repeat
    one are stored one after the other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_segments(tokenizer, end_id), _SEGMENT).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.uint16 if row["id_bytes"] == 2 else np.uint32).astype("<u4")
            cuts = EliasFano(row["starts"]).all()
            doc_ids = np.frombuffer(pa.decompress(row["doc_ids"], 8 * (len(cuts) - 1), "zstd", asbytes=True), np.int64)
            data = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids), pa.array(row["base"] + row["first_token"] + cuts[:-1]), pa.array(np.diff(cuts)), data.cast(pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 4 bytes each)."""
    stored = spark.read.parquet(path)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # One row per shuffle partition of the writing job: small enough for one window and a broadcast.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    placed = stored.join(F.broadcast(shards), "shard").select("base", "first_token", "id_bytes", "ids", "starts", "doc_ids")
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")

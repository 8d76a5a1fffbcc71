"""Token ids of a corpus as flat binary files that training jobs can memory-map.

Documents are range-partitioned by ``doc_id`` and every partition writes one
shard of three flat files:

- ``<shard>.tokens``: the token ids, little-endian unsigned integers of 2 or 4 bytes;
- ``<shard>.offsets``: 64-bit positions where each document starts in the shard, and the shard's length;
- ``<shard>.documents``: the 64-bit ``doc_id`` of each document (``NULL_ID`` where it is null).

A small Parquet manifest lists the shards in order with their sizes. Prefix
sums over it give the number of tokens before each shard, so positions in the
whole corpus need no second pass. Each attempt of a task writes files of its
own and only those the manifest names count, so lost executors leave at worst
unused files.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.tokens import text_encoder
from opslens.session import open_store

NULL_ID = -(1 << 63)
MANIFEST = "shard int, stem string, id_bytes int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int,
                      word_by_word: bool = False) -> None:
    """Encode every ``text`` of ``docs`` and write the shards and their manifest to ``folder``.

    ``end_id`` closes each document. Null and empty texts give a document of
    that id alone; repeated rows are written as often as they occur, equal
    ``doc_id`` ordered by text, null ``doc_id`` first. ``folder`` must be new
    and reachable by all executors; other columns of ``docs`` are ignored.
    """
    def write(batches):
        encoder = text_encoder(tokenizer_file, word_by_word)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = open_store(folder)
        task = TaskContext.get()
        stem = f"{task.partitionId():06d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}"
        sizes, ids = [0], []
        with store.open_output_stream(f"{root}/shards/{stem}.tokens") as out:
            for part in slices(batches):
                encoded = [e + end for e in encoder.encode(utf8(part))]
                out.write(b"".join(encoded))
                sizes += [len(e) // encoder.dtype.itemsize for e in encoded]
                ids += part.column("doc_id").fill_null(NULL_ID).to_pylist()
        offsets = np.cumsum(sizes, dtype="<i8")
        for end_of_name, values in (("offsets", offsets), ("documents", np.array(ids, "<i8"))):
            with store.open_output_stream(f"{root}/shards/{stem}.{end_of_name}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{"shard": task.partitionId(), "stem": stem, "n_docs": len(ids),
                                           "id_bytes": encoder.dtype.itemsize, "n_tokens": int(offsets[-1])}],
                                         pa.schema([("shard", pa.int32()), ("stem", pa.string()),
                                                    ("id_bytes", pa.int32()), ("n_docs", pa.int64()),
                                                    ("n_tokens", pa.int64())]))

    store, root = open_store(folder)
    store.create_dir(f"{root}/shards", recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, *, with_ids: bool = False) -> DataFrame:
    """The documents of a folder of token files, from the files alone.

    Gives ``doc_id``, ``start`` (tokens before the document in the corpus),
    ``n_tokens``, ``ids_crc32`` (checksum of the ids as little-endian unsigned
    32-bit integers) and, if asked for, the ``token_ids`` themselves.
    """
    def read(batches):
        store, root = open_store(folder)

        def load(name, dtype):
            if isinstance(store, fs.LocalFileSystem):
                with pa.memory_map(f"{root}/shards/{name}") as f:
                    return np.frombuffer(f.read_buffer(), dtype)
            with store.open_input_file(f"{root}/shards/{name}") as f:
                return np.frombuffer(f.read_buffer(), dtype)

        for shard in (row for batch in batches for row in batch.to_pylist() if row["n_docs"]):
            ids, offsets = load(f"{shard['stem']}.documents", "<i8"), load(f"{shard['stem']}.offsets", "<i8")
            tokens = load(f"{shard['stem']}.tokens", f"<u{shard['id_bytes']}")
            for a in range(0, len(ids), 2000):
                b = min(a + 2000, len(ids))
                parts = [tokens[i:j] for i, j in zip(offsets[a:b], offsets[a + 1:b + 1])]
                columns = [pa.array(ids[a:b], mask=ids[a:b] == NULL_ID), pa.array(offsets[a:b] + shard["base"]),
                           pa.array(np.diff(offsets[a:b + 1])),
                           pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    # One row per shard, so a single ordered window is small at any corpus size.
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return based.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids)

"""Token ids of all documents in compressed files, in ascending order of key.

Documents are sorted across tasks; each task writes one file.  A file holds
blocks of ids (see ``range_coder``), each with its length and CRC-32, then an
index of its documents, and ends with the place of that index.  A manifest
lists the files of finished tasks in order, with the number of ids before
each.  What a lost task left behind is not in it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.batches import once_per_worker, texts_of
from farebox.llm.byte_tokens import CachedTokenizer
from farebox.llm.range_coder import BLOCK, decode_blocks, encode_blocks
from farebox.llm.token_counts import in_parts
from farebox.session import stored

MAGIC = b"FBIDS002"
TOGETHER = 2048  # blocks coded side by side
def _write_file(folder: str, docs) -> dict | None:
    """Writes one file from an iterator of (key, packed ids)."""
    first = next(docs, None)
    if first is None:
        return None
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.ids"
    keys, sizes, held, waiting = [], [], [], 0
    with files.open_output_stream(f"{root}/{name}") as out:
        out.write(MAGIC)

        def flush(count: int) -> None:
            ids = np.concatenate(held) if held else np.zeros(0, np.uint32)
            for size, crc, code in encode_blocks(ids[:count]):
                out.write(struct.pack("<III", size, crc, len(code)) + code)
            held[:] = [ids[count:]]

        while first is not None:
            key, packed = first
            ids = np.frombuffer(packed, "<u4")
            keys.append(key)
            sizes.append(len(ids))
            held.append(ids)
            waiting += len(ids)
            while waiting >= TOGETHER * BLOCK:
                flush(TOGETHER * BLOCK)
                waiting -= TOGETHER * BLOCK
            first = next(docs, None)
        flush(waiting)
        place = out.tell()
        index = pa.table({"key": pa.array(keys, pa.int64()), "size": pa.array(sizes, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as writer:
            writer.write_table(index)
        content = zlib.compress(sink.getvalue())
        out.write(content + struct.pack("<QI", place, zlib.crc32(content)) + MAGIC)
    return {"path": f"{folder}/{name}", "n_docs": len(keys), "n_ids": int(sum(sizes))}


def read_file(path: str):
    """The documents of one file in order: (key, ids)."""
    files, place = pyarrow.fs.FileSystem.from_uri(path)
    with files.open_input_file(place) as source:
        size, tail = source.size(), 12 + len(MAGIC)
        end, crc = struct.unpack("<QI", source.read_at(tail, size - tail)[:12])
        content = source.read_at(size - tail - end, end)
        if source.read_at(len(MAGIC), 0) != MAGIC or zlib.crc32(content) != crc:
            raise ValueError(f"{path} is damaged")
        index = pa.ipc.open_stream(zlib.decompress(content)).read_all()
        source.seek(len(MAGIC))
        held = np.zeros(0, np.uint32)
        for key, count in zip(index["key"].to_pylist(), index["size"].to_pylist()):
            parts = [held]
            have = len(held)
            while have < count:
                parts.append(decode_blocks(_next_blocks(source, end)))
                have += len(parts[-1])
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield key, held[:count]
            held = held[count:]


def _next_blocks(source, end: int) -> list[tuple[int, int, bytes]]:
    blocks = []
    while len(blocks) < TOGETHER and source.tell() < end:
        size, crc, length = struct.unpack("<III", source.read(12))
        blocks.append((size, crc, source.read(length)))
        if size < BLOCK:
            break
    return blocks


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encodes every whole text, adds ``end_id``, and writes the ids in ascending order of key.

    ``folder`` is a URI that all executors reach; ``tokenizer`` the path of a
    definition file, by default byte_bpe_50k.json in $TOKENIZER_DIR.  Null
    and empty texts have the end id only; rows without a key come first, rows
    with the same key in the order of a hash of their text.  Other columns
    are not read.  Returns the manifest: path, n_docs, n_ids and
    ``first_id``, the number of ids in the files before.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    ending = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = once_per_worker(CachedTokenizer, definition, lambda: CachedTokenizer(definition))

        def encoded():
            for batch in batches:
                keys = iter(batch.column(0).to_pylist())
                for part in in_parts(texts_of(batch.column(1))):
                    for ids in encoder.encode(part):
                        yield next(keys), ids + ending

        if written := _write_file(folder, encoded()):
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), **written}])

    order = ("key", "tie")
    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("key", "text")
    )
    written = stored(
        ordered.mapInArrow(run, "part long, path string, n_docs long, n_ids long"), "token-manifest"
    )
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")  # one row for each file
    return written.withColumn("first_id", before).drop("part")


def read_documents(manifest: DataFrame) -> DataFrame:
    """The documents in the files of a manifest.

    Returns doc_id, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (binary: little-endian unsigned 32-bit, end id included).
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, held = [], 0
                for key, ids in read_file(path):
                    rows.append({"doc_id": key, "start": start, "n_tokens": len(ids), "ids": ids.tobytes()})
                    start += len(ids)
                    held += len(ids)
                    if held >= 4 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = max(1, manifest.count())
    return manifest.select("path", "first_id").repartition(files).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )

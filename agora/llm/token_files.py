"""Store token ids in word-aligned compressed files and read them back.

Ids are packed by Simple-8b: a 64-bit word holds a selector in its top four
bits and, below it, as many ids as fit in equal widths, from 60 of one bit to
one of 60 bits.  Values of 60 bits or more leave a zero in their place and are
kept beside the words with their positions.

A file is a sequence of blocks, each a header ``(ids, words, escapes)``, the
words, and the escapes' positions and values.  Arrow tables at its end say where
the blocks begin and which documents the file holds, and the last eight bytes say where
those tables begin.  All numbers are little-endian.  Each block can be read on its
own, and one selector's words are decoded together.

Documents are stored in ascending ``doc_id`` order, null ids first, equal ids
by text.  A null text counts as empty.  An empty table gives no files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from agora.llm.packing import END_ID, TOKENIZER
from agora.llm.tokens import encoder
from agora.session import scratch_path

# Ids in a word and bits of each, by selector.
LAYOUT = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3),
          (30, 2), (60, 1))
BLOCK = 1 << 16
FILES = "first_part int, path string, documents long, ids long"


def encode_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for ``values`` (unsigned 64-bit), and the positions escaped."""
    values = values.astype(np.uint64)
    escaped = np.flatnonzero(values >> np.uint64(60))
    values[escaped] = 0
    selector = np.zeros(len(values), np.int64)
    width = np.frexp(values.astype(np.float64))[1].astype(np.int8)
    wide = np.zeros(len(values) + 1, np.int32)
    for k, (count, bits) in enumerate(LAYOUT[1:], 1):
        np.cumsum(width > bits, out=wide[1:])
        fits = wide[count:] == wide[:max(len(wide) - count, 0)]
        if not fits.any():
            break
        selector[np.flatnonzero(fits)] = k
    following = (np.arange(len(values)) + np.array([c for c, _ in LAYOUT])[selector]).tolist()
    starts, at, end = [], 0, len(following)
    while at < end:
        starts.append(at)
        at = following[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k in np.unique(chosen):
        count, bits = LAYOUT[k]
        own = np.flatnonzero(chosen == k)
        for slot in range(count):
            words[own] |= values[starts[own] + slot] << np.uint64(slot * bits)
    return words, escaped


def decode_words(words: np.ndarray) -> np.ndarray:
    """The values packed in ``words``, escaped ones as zero."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUT])[chosen]
    ends = np.cumsum(counts)
    values = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for k in np.unique(chosen):
        count, bits = LAYOUT[k]
        own = np.flatnonzero(chosen == k)
        for slot in range(count):
            values[ends[own] - count + slot] = (words[own] >> np.uint64(slot * bits)) & np.uint64((1 << bits) - 1)
    return values


def pack_block(values: np.ndarray) -> bytes:
    words, escaped = encode_words(values)
    head = np.array([len(values), len(words), len(escaped)], "<u8")
    return b"".join(x.astype("<u8").tobytes() for x in (head, words, escaped, values[escaped]))


def unpack_block(data: bytes) -> np.ndarray:
    numbers = np.frombuffer(data, "<u8")
    _, n_words, n_escaped = (int(x) for x in numbers[:3])
    values = decode_words(numbers[3:3 + n_words])
    beside = numbers[3 + n_words:]
    values[beside[:n_escaped].astype(np.int64)] = beside[n_escaped:2 * n_escaped]
    return values


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path) if ":" in path else (pa.fs.LocalFileSystem(), path)


def _table(columns: dict[str, pa.Array]) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> list[Row]:
    """Write one file a partition into ``folder``; returns the files in order
    with what they hold.  A task that runs again writes its own file anew under
    a name of its own, and only the successful attempt's file is listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, doc_ids, counts, blocks, at = TaskContext.get(), [], [], [], 0
        path = f"{folder}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.s8b"
        waiting, out = np.zeros(0, np.uint32), None
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids, own = encoder(tokenizer).encode(part.column(1).to_pylist(), end_id)
                if out is None:
                    system, name = _open(path)
                    system.create_dir(name.rsplit("/", 1)[0])
                    out = system.open_output_stream(name)
                doc_ids.append(part.column(0))
                counts.append(own)
                waiting = np.append(waiting, ids)
                while len(waiting) >= BLOCK:
                    blocks.append(at)
                    at += out.write(pack_block(waiting[:BLOCK]))
                    waiting = waiting[BLOCK:]
        if out is None:
            return
        if len(waiting):
            blocks.append(at)
            at += out.write(pack_block(waiting))
        lengths = np.concatenate(counts)
        index = _table({"doc_id": pa.chunked_array(doc_ids), "length": pa.array(lengths)})
        out.write(_table({"offset": pa.array([*blocks, at], pa.int64())}) + index + np.array([at], "<u8").tobytes())
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([task.partitionId()], pa.int32()), pa.array([path]),
                                          pa.array([len(lengths)]), pa.array([int(lengths.sum())])],
                                         names=["first_part", "path", "documents", "ids"])

    ordered = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return sorted(ordered.mapInArrow(run, FILES).collect())  # one row a file


def read_token_files(spark: SparkSession, files: list[Row]) -> DataFrame:
    """``(doc_id, start, ids)`` of every document; ``start`` counts the ids of
    all documents before it, ``ids`` holds unsigned 32-bit little-endian ids."""
    schema = "doc_id long, start long, ids binary"
    starts = np.cumsum([0, *(f["ids"] for f in files)])
    listed = spark.createDataFrame([(f["path"], int(s)) for f, s in zip(files, starts, strict=False)],
                                   "path string, start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    size = file.size()
                    end = int(np.frombuffer(file.read_at(8, size - 8), "<u8")[0])
                    tail = pa.BufferReader(file.read_at(size - 8 - end, end))
                    offsets = pa.ipc.open_stream(tail).read_all()["offset"].to_numpy()
                    index = pa.ipc.open_stream(tail).read_all()
                    ends = np.cumsum(index["length"].to_numpy())
                    done, first, rest = 0, 0, b""
                    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                        data = rest + unpack_block(file.read_at(int(b - a), int(a))).astype("<u4").tobytes()
                        last = int(np.searchsorted(ends, done + len(data) // 4, side="right"))
                        cuts = (np.append(done, ends[first:last]) - done) * 4
                        yield pa.RecordBatch.from_arrays([
                            index["doc_id"].slice(first, last - first).combine_chunks(), pa.array(start + done + cuts[:-1] // 4),
                            pa.array([data[x:y] for x, y in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                            names=["doc_id", "start", "ids"])
                        rest, done, first = data[cuts[-1]:], done + int(cuts[-1]) // 4, last

    return listed.repartition(max(len(files), 1)).mapInArrow(run, schema)


def stored_token_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Write every document's token ids and return what the files hold."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    files = write_token_files(documents, out or scratch_path(spark, "token-files"), tokenizer)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

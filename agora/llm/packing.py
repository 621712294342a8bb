"""Pack tokenised documents into as few fixed-length sequences as possible.

A document longer than a sequence is cut into full pieces, with what is left
over as its first piece.  Pieces longer than a third of the capacity fit at
most two to a sequence: each, from the longest down, is matched with the
longest other one that still fits.  Shorter pieces then go, longest first,
where they leave the smallest gap (best fit).

The plan needs only how many pieces there are of each length, so it costs the
driver the same for any corpus.  It says, for runs of equal pieces, which
sequences take them; every piece finds its place from its length and its
number among the pieces of that length.

A null text counts as empty and is packed as its end token alone.  Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.sizes import broadcast_if_small
from agora.llm.tokens import encoder
from agora.operators.materialize import materialize
from agora.session import scratch_path

CAPACITY = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"

PIECES = ("part int, doc_id long, piece int, start long, length int, number long, ids binary")
_PIECES = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int32()), ("number", pa.int64()), ("ids", pa.binary())])


def pack_lengths(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length ``n``.

    Returns rows ``(length, first, sequence, offset)``: pieces ``first``,
    ``first + 1``, ... of that length, up to the next row's first, go to
    ``sequence``, ``sequence + 1``, ... at ``offset``.
    """
    left = [int(c) for c in counts]
    groups: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = defaultdict(list)  # by gap: bins, contents
    large = capacity // 3
    for n in range(capacity, large, -1):
        while left[n]:
            mate = next((m for m in range(min(capacity - n, n if left[n] > 1 else n - 1), large, -1) if left[m]), 0)
            bins = left[n] // 2 if mate == n else min(left[n], left[mate]) if mate else left[n]
            left[n] -= bins
            if mate:
                left[mate] -= bins
            groups[capacity - n - mate].append((bins, ((n, 1), (mate, 1)) if mate else ((n, 1),)))
    for n in range(large, 0, -1):
        if left[n]:
            groups[capacity].append((left[n], ()))  # more than enough empty bins; unused ones are dropped below
        for gap in sorted(g for g in groups if g >= n):
            if not left[n]:
                break
            each, kept = gap // n, []
            for bins, contents in groups.pop(gap):
                full = min(bins, left[n] // each)
                rest = left[n] - full * each if full < bins else 0
                left[n] -= full * each + rest
                for number, items in ((full, each), (1, rest)):
                    if number and items:
                        groups[gap - items * n].append((number, (*contents, (n, items))))
                if bins - full - bool(rest):
                    kept.append((bins - full - bool(rest), contents))
            if kept:
                groups[gap].extend(kept)
        groups.pop(capacity, None)
    rows, used, sequence = [], [0] * (capacity + 1), 0
    for gap in sorted(groups):
        for bins, contents in groups[gap]:
            offset = 0
            for n, items in contents:
                for _ in range(items):
                    rows.append((n, used[n], sequence, offset))
                    used[n] += bins
                    offset += n
            sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise and cut; ``number`` counts the equal lengths within a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, 512).columns)
                ids, counts = encoder(tokenizer).encode(texts, end_id)
                n_pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), n_pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                first = counts - (n_pieces - 1) * capacity
                length = np.where(piece == 0, first[owner], capacity)
                start = np.where(piece == 0, 0, first[owner] + (piece - 1) * capacity)
                order = np.argsort(length, kind="stable")
                runs = np.bincount(length, minlength=capacity + 1)
                number = np.empty(len(length), np.int64)
                number[order] = np.arange(len(length)) - np.repeat(np.cumsum(runs) - runs, runs)
                number += seen[length]
                seen += runs
                cuts = np.append(0, np.cumsum(length)) * 4
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(owner), part), pa.int32()), pa.array([doc_ids[k] for k in owner], pa.int64()),
                    pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()), pa.array(number),
                    pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], schema=_PIECES)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)`` of every piece.

    ``ids`` holds unsigned 32-bit little-endian token ids.  The pieces are
    written once to the shared checkpoint folder; planning reads lengths only.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    cut_pieces(documents, tokenizer, capacity, end_id).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row a length at most
        counts[row["length"]] = row["n"]
    plan = pack_lengths(counts, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import pandas as pd

        n = length.to_numpy().astype(np.int64)
        row = plan[np.searchsorted(keys, (n << 48) + number.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + number.to_numpy() - row[:, 1], "offset": row[:, 3]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    at = place(F.col("length"), F.col("before") + F.col("number"))
    before = broadcast_if_small(materialize(before))
    return (pieces.join(before, ["part", "length"]).withColumn("at", at)
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids",
                    "at.sequence_id", "at.offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

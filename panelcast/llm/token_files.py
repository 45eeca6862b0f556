"""Token-id files: documents encoded, packed in blocks and stored in id order.

Ids are packed by patched frame of reference.  A block holds 256 ids: its
minimum is subtracted, the rest is packed at the width that nine ids in ten need,
and the others go to an exception list.  An index of block starts lets a reader
unpack any stretch alone.

A file row holds a segment: some documents that follow each other in id order,
their lengths, the packed blocks and the block index.  Files are written through
Spark's Parquet writer, so they work in any store that Spark writes to and a lost
task leaves nothing half-written behind.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

BLOCK_IDS = 256
PLAIN_SHARE = 0.9
SEGMENT_DOCUMENTS = 256
REMEMBERED_STRETCHES = 1_000_000
_HEADER = struct.Struct("<IBH")


def pack_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed blocks of unsigned 32-bit ids, and where each block starts."""
    blocks = -(-len(ids) // BLOCK_IDS)
    table = np.zeros((blocks, BLOCK_IDS), np.uint32)
    table.ravel()[: len(ids)] = ids
    if blocks:
        table.ravel()[len(ids) :] = ids[-1]
    base = table.min(axis=1)
    table -= base[:, None]
    at = int(BLOCK_IDS * PLAIN_SHARE)
    width = np.ceil(np.log2(np.partition(table, at, axis=1)[:, at].astype(np.float64) + 1)).astype(np.int64)
    over = table >> np.minimum(width, 31).astype(np.uint32)[:, None] != 0
    over[width == 32] = False
    rows, places = np.nonzero(over)
    values = table[rows, places]
    first = np.searchsorted(rows, np.arange(blocks + 1))
    packed: list[bytes] = [b""] * blocks
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        bits = table[chosen].astype("<u4").view(np.uint8).reshape(len(chosen), BLOCK_IDS, 4)
        bits = np.unpackbits(bits, axis=2, bitorder="little")[:, :, :w].reshape(len(chosen), -1)
        for block, row in zip(chosen, np.packbits(bits, axis=1, bitorder="little"), strict=True):
            packed[block] = row.tobytes()
    places, values = places.astype(np.uint8), values.astype("<u4")
    out = [
        _HEADER.pack(b, w, e - s) + p + places[s:e].tobytes() + values[s:e].tobytes()
        for b, w, s, e, p in zip(base.tolist(), width.tolist(), first[:-1].tolist(), first[1:].tolist(), packed, strict=True)
    ]
    return b"".join(out), np.cumsum([0, *map(len, out)])[:-1]


def unpack_ids(payload: bytes, starts: np.ndarray, first: int, last: int) -> np.ndarray:
    """The ids from ``first`` up to ``last``, reading only the blocks that hold them."""
    begin, end = first // BLOCK_IDS, -(-last // BLOCK_IDS)
    table = np.zeros((max(end - begin, 0), BLOCK_IDS), np.uint32)
    by_width: dict[int, list[tuple[int, int]]] = {}
    patches, bases = [], []
    for row, start in enumerate(starts[begin:end].tolist()):
        base, width, patched = _HEADER.unpack_from(payload, start)
        body = start + _HEADER.size
        by_width.setdefault(width, []).append((row, body))
        bases.append(base)
        if patched:
            patches.append((row, body + BLOCK_IDS // 8 * width, patched))
    data = np.frombuffer(payload, np.uint8)
    for width, blocks in by_width.items():
        if width:
            rows, bodies = np.array(blocks).T
            bits = np.unpackbits(data[bodies[:, None] + np.arange(BLOCK_IDS // 8 * width)], axis=1, bitorder="little")
            whole = np.zeros((len(rows), BLOCK_IDS, 32), np.uint8)
            whole[:, :, :width] = bits.reshape(len(rows), BLOCK_IDS, width)
            table[rows] = np.packbits(whole, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row, at, patched in patches:
        table[row, data[at : at + patched]] = np.frombuffer(payload, "<u4", patched, at + patched)
    table += np.array(bases, np.uint32)[:, None]
    return table.ravel()[first - begin * BLOCK_IDS : last - begin * BLOCK_IDS]


class TextEncoder:
    """Encodes with the tokenizers library, each distinct stretch of text once.

    A stretch is a word with the space before it, or blanks.  The vocabulary never joins ids across stretches, so their
    ids in a row are those of the text.  Texts with a special token's string, or with control characters that the
    library does not take for blanks, are encoded whole.
    """

    _stretches = re.compile(r" ?\S+|\s+(?!\S)|\s+")

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(["[\x1c-\x1f]", *map(re.escape, special)]))
        self.known: dict[str, bytes] = {}
        (self.line_end,) = self.library.encode("\n", add_special_tokens=False).ids

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, stretches: set[str]) -> None:
        """Encode words as the lines of one text, which is faster than one by one, and blanks alone."""
        words = [s for s in stretches if not s.isspace()]
        if words:
            ids = self._ids("\n".join(words))
            data, ends = ids.tobytes(), [*(4 * np.flatnonzero(ids == self.line_end)).tolist(), 4 * len(ids)]
            self.known.update(zip(words, [data[a:b] for a, b in zip([0, *[e + 4 for e in ends[:-1]]], ends, strict=True)], strict=True))
        self.known.update((s, self._ids(s).tobytes()) for s in stretches if s.isspace())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [None if self.whole.search(t) else self._stretches.findall(t) for t in texts]
        if len(self.known) > REMEMBERED_STRETCHES:
            self.known.clear()
        self._learn({s for stretches in split if stretches for s in stretches}.difference(self.known))
        return [self._ids(t).tobytes() if s is None else b"".join(map(self.known.__getitem__, s)) for t, s in zip(texts, split, strict=True)]


_encoders: dict[str, TextEncoder] = {}

_SEGMENTS = "part int, before long, ids array<{id}>, lengths array<int>, blocks binary, block_starts array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id``, and write all ids under ``path`` in ascending order of document id.

    A NULL or empty text gives the end id alone.  Rows without an id come first; rows that share an id stand side by
    side.  An empty table gives files without rows.  ``path`` must not exist yet.
    """
    name = os.path.basename(vocabulary)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.crc32(F.col(text_col).cast("binary")).alias("tie"))
    ordered = docs.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(name) or _encoders.setdefault(name, TextEncoder(SparkFiles.get(name)))
        end, before, part = np.array([end_id], "<u4").tobytes(), 0, TaskContext.get().partitionId()
        for batch in batches:
            for begin in range(0, batch.num_rows, SEGMENT_DOCUMENTS):
                rows = batch.slice(begin, SEGMENT_DOCUMENTS)
                encoded = [e + end for e in encoder.encode([t or "" for t in rows.column(1).to_pylist()])]
                lengths = [len(e) // 4 for e in encoded]
                blocks, starts = pack_ids(np.frombuffer(b"".join(encoded), "<u4"))
                values = [part, before, rows.column(0), lengths, blocks, starts]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)
                before += sum(lengths)

    schema = T._parse_datatype_string(_SEGMENTS.format(id=docs.schema["id"].dataType.simpleString()))
    arrow = _arrow_schema(schema)
    ordered.mapInArrow(pack, schema).write.parquet(path)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``id``, ``start`` (ids of all documents before it) and ``token_ids``.

    ``token_ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per writing task, so the packed ids stay where they are.
    files = files.join(F.broadcast(totals.select("part", F.coalesce(earlier, F.lit(0).cast("long")).alias("parts_before"))), "part")
    schema = T.StructType([
        T.StructField("id", files.schema["ids"].dataType.elementType), T.StructField("start", T.LongType()), T.StructField("token_ids", T.BinaryType()),
    ])
    names = ["before", "parts_before", "ids", "lengths", "blocks", "block_starts"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                before, parts_before, _, lengths, blocks, starts = (c[i].as_py() for c in batch.columns)
                bounds = np.cumsum([0, *lengths])
                data = unpack_ids(blocks, np.array(starts, np.int64), 0, int(bounds[-1])).astype("<u4").tobytes()
                tokens = [data[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2)[i].values, pa.array(bounds[:-1] + before + parts_before), pa.array(tokens, pa.binary())], names=schema.names
                )

    return files.select(*names).mapInArrow(unpack, schema)

"""Benchmark decontamination: Wu-Manber search for benchmark passages in documents, on words.

Every run of ten consecutive words of a benchmark item is a pattern; an item of
fewer words is one pattern.  Patterns of one length share two tables.  The shift
table says, for a block of two words, how far the search may jump because no
pattern has that block any nearer to its end.  Where the jump is zero, the
suffix buckets name the patterns that end in that block, and a comparison word
for word confirms the occurrence.  Many stretches of text are searched side by
side, each jumping by its own shifts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.words import ALPHANUMERIC, hash_words, mix
from panelcast.sources.storage import new_run_root, persist_and_reload

WINDOW_WORDS = 10
#: Item text that is sent to the executors at once; more items are searched for in further passes.
PASS_BYTES = 8 << 20
STRETCH = 512
SHIFT_BITS = 20


class Patterns:
    """The distinct patterns of one length, with shift table and suffix buckets."""

    def __init__(self, words: np.ndarray, items: np.ndarray) -> None:
        """``words``: one pattern a row; ``items``: the item that each comes from."""
        self.words, which = np.unique(words, axis=0, return_inverse=True)
        self.length = words.shape[1]
        self.block = min(2, self.length)
        order = np.argsort(which, kind="stable")
        self.items, self.first_item = items[order], np.searchsorted(which[order], np.arange(len(self.words) + 1))
        self.shift = np.full(1 << SHIFT_BITS, self.length - self.block + 1, np.int16)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._slot(self._blocks(self.words, end)), self.length - 1 - end)
        suffix = self._blocks(self.words, self.length - 1)
        order = np.argsort(suffix, kind="stable")
        self.words, self.suffix, self.pattern = self.words[order], suffix[order], order

    def _blocks(self, words: np.ndarray, end: int) -> np.ndarray:
        return self._join(words[:, end - 1], words[:, end]) if self.block == 2 else words[:, end]

    @staticmethod
    def _join(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return mix(one * np.uint64(0x9E3779B97F4A7C15) + other)

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def search(self, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word positions and pattern numbers of all occurrences in ``text``, whose documents begin at ``first``."""
        lengths = np.maximum(np.diff(first) - self.length + 1, 0)
        stretches = -(-lengths // STRETCH)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(first[:-1] + self.length - 1, stretches) + nth * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(first[1:], stretches))
        ends, blocks = [], []
        while len(at):
            block = self._join(text[at - 1], text[at]) if self.block == 2 else text[at]
            shift = self.shift[self._slot(block)]
            ends.append(at[shift == 0])
            blocks.append(block[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not ends:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ends, blocks = np.concatenate(ends), np.concatenate(blocks)
        low, high = np.searchsorted(self.suffix, blocks), np.searchsorted(self.suffix, blocks, "right")
        found_ends, found = [ends[:0]], [ends[:0]]
        while len(ends := ends[keep := low < high]):
            low, high = low[keep], high[keep]
            same = np.ones(len(ends), bool)
            for back in range(self.length):
                same &= text[ends - back] == self.words[low, self.length - 1 - back]
            found_ends.append(ends[same])
            found.append(self.pattern[low[same]])
            low = low + 1
        return np.concatenate(found_ends), np.concatenate(found)

    def items_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``patterns`` and the items that hold them."""
        counts = self.first_item[patterns + 1] - self.first_item[patterns]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(np.arange(len(patterns)), counts), self.items[np.repeat(self.first_item[patterns], counts) + nth]


def build_patterns(texts: list[str | None]) -> list[Patterns]:
    """The patterns of all items, grouped by length; items are numbered in the order given."""
    words, first = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    sizes = np.diff(first)
    tables = []
    for length in range(1, WINDOW_WORDS + 1):
        items = np.flatnonzero(sizes == length if length < WINDOW_WORDS else sizes >= length)
        counts = sizes[items] - length + 1
        if len(items):
            owner = np.repeat(items, counts)
            start = np.repeat(first[items], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            tables.append(Patterns(words[start[:, None] + np.arange(length)], owner))
    return tables


def _marked(batch: pa.RecordBatch, text_at: int, tables: list[Patterns], names: np.ndarray) -> tuple[list, list, list]:
    """Per row: the number of words, the hit word positions and the names of the items found that have one."""
    words, first = hash_words(batch.column(text_at), ALPHANUMERIC)
    cover = np.zeros(len(words) + 1, np.int64)
    doc_items = [np.empty((0, 2), np.int64)]
    for table in tables:
        ends, patterns = table.search(words, first)
        np.add.at(cover, ends - table.length + 1, 1)
        np.add.at(cover, ends + 1, -1)
        at, items = table.items_of(patterns)
        docs = np.searchsorted(first, ends[at], "right") - 1
        doc_items.append(np.unique(np.column_stack([docs, items]), axis=0))
    hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    bounds = np.searchsorted(hit, first)
    pairs = np.unique(np.concatenate(doc_items), axis=0)
    item_bounds = np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1))
    hits = [(hit[a:b] - start).astype(np.int32) for a, b, start in zip(bounds[:-1], bounds[1:], first[:-1], strict=True)]
    found = [[name for name in names[pairs[a:b, 1]] if name is not None] for a, b in zip(item_bounds[:-1], item_bounds[1:], strict=True)]
    return np.diff(first).tolist(), hits, found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions of words inside an occurrence) and ``hit_items`` (item ids as strings).

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII letters lower-cased.  A NULL or empty text has no words and
    no hits; an item without words matches nothing.  The text of an item without an id is searched for too, but ``hit_items`` cannot
    name it.  Repeated items count once.  An empty benchmark gives rows without hits.  Columns of ``docs`` with the new names are replaced.

    Item texts go to the executors in passes of ``PASS_BYTES``, whatever the size of the benchmark.
    """
    spark = docs.sparkSession
    added = ["n_words", "hit_words", "hit_items"]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), "text")
    passes = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES))
    columns = [c for c in docs.columns if c not in added]
    text_at = columns.index(text_col)
    none = {"hit_words": F.lit([]).cast("array<int>"), "hit_items": F.lit([]).cast("array<string>")}
    out = docs.select(*columns).withColumns(none)
    schema = T.StructType([*out.schema, *T._parse_datatype_string("n_words long, new_words array<int>, new_items array<string>")])
    root = new_run_root(spark, "decontamination")
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == turn).collect()
        sent = spark.sparkContext.broadcast((build_patterns([r.text for r in part]), np.array([r.item for r in part], object)))

        def mark(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, batch.num_rows, 1024):
                    rows = batch.slice(begin, 1024)
                    n_words, hits, found = _marked(rows, text_at, *sent.value)
                    new = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=schema.names)

        out = out.mapInArrow(mark, schema)
        merged = {f"hit_{kind}": F.array_union(f"hit_{kind}", f"new_{kind}") for kind in ("words", "items")}
        out = out.select(*columns, "n_words", *[c.alias(name) for name, c in merged.items()])
        if turn < passes - 1:
            out = persist_and_reload(spark, out, f"{root}/pass_{turn}").select(*columns, "hit_words", "hit_items")
    return out

"""Language identification by cross-parsing against suffix automata.

Each language has a sample of labelled text and the automaton of all its
substrings.  A text is parsed greedily into the longest phrases that occur in the
sample; the better the sample matches the text, the fewer phrases it takes.  The
phrase count per character, times the logarithm of the sample's size, estimates
the cross entropy, and the language with the lowest estimate wins.

Only the ways that an automaton has are stored, in one hash table for all of them,
so its size follows the samples and not the number of different letters.  Texts are
cut into blocks that are parsed side by side, one symbol of all blocks at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
BLOCK = 1024


def _symbols(text: str) -> np.ndarray:
    """The lower-case letters of a text as code points, with one 0 for whatever stands between words."""
    return np.frombuffer(re.sub(r"[\W\d_]+", "\0", text.lower()).encode("utf-32-le", "surrogatepass"), np.uint32)


def _automaton(text: list[int]) -> list[dict[int, int]]:
    """The ways on from each state of the suffix automaton of ``text``; state 0 is the start."""
    ways, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state = len(ways)
        ways.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, state
        while at >= 0 and symbol not in ways[at]:
            ways[at][symbol] = state
            at = link[at]
        if at < 0:
            continue
        target = ways[at][symbol]
        if length[target] > length[at] + 1:
            copy = len(ways)
            ways.append(dict(ways[target]))
            link.append(link[target])
            length.append(length[at] + 1)
            while at >= 0 and ways[at].get(symbol) == target:
                ways[at][symbol] = copy
                at = link[at]
            link[target] = target = copy
        link[state] = target
    return ways


class WayTable:
    """Finds where keys lead, for many keys at once: a hash table with linear probing.  Keys and targets are above 0."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray) -> None:
        bits = max(1, 2 * len(keys)).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.targets = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.targets[slots[placed]] = targets[placed]
            keys, targets, slots = keys[~placed], targets[~placed], (slots[~placed] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The target of each key, 0 for a key that is not there."""
        slots = self._slots(keys)
        there = self.keys.take(slots)
        same = there == keys
        found = self.targets.take(slots) * same
        open_ = np.flatnonzero(~same & (there != 0))
        keys, slots = keys.ravel()[open_], slots.ravel()[open_]
        while len(open_):
            slots = (slots + 1) & self.last
            there = self.keys.take(slots)
            same = there == keys
            found.ravel()[open_[same]] = self.targets.take(slots[same])
            going = ~same & (there != 0)
            open_, keys, slots = open_[going], keys[going], slots[going]
        return found


class PhraseTables:
    """The suffix automata of all languages' samples, their states numbered from 1.

    State 0 has no way on: texts begin there, and a symbol that the sample lacks leads there.  Where a state has no way
    on, a new phrase begins, and ``restart`` says for each language and symbol where it goes from its first symbol.
    """

    def __init__(self, samples: list[str]) -> None:
        texts = [_symbols(s) for s in samples]
        letters = np.unique(np.concatenate(texts))
        self.code_of = np.zeros(int(letters[-1]) + 2, np.int32)
        self.code_of[letters] = np.arange(1, len(letters) + 1)
        self.width, begin, keys, targets = len(letters) + 1, 0, [], []
        self.restart = np.zeros((len(texts), self.width), np.int32)
        for restart, text in zip(self.restart, texts, strict=True):
            first, *ways = _automaton(self.code_of[text].tolist())
            restart[list(first)] = [begin + target for target in first.values()]
            sizes = np.fromiter(map(len, ways), np.int64, len(ways))
            symbols = np.fromiter((symbol for way in ways for symbol in way), np.int64, sizes.sum())
            keys.append(np.repeat(np.arange(begin + 1, begin + len(ways) + 1), sizes) * self.width + symbols)
            targets.append(begin + np.fromiter((target for way in ways for target in way.values()), np.int64, sizes.sum()))
            begin += len(ways)
        self.ways = WayTable(np.concatenate(keys), np.concatenate(targets))
        self.weights = np.log2([len(t) + 2 for t in texts])

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Estimated bits per character of each text (rows) under each language (columns); no text may be empty."""
        symbols = [_symbols(t) for t in texts]
        lengths = np.array([len(s) for s in symbols])
        codes = self.code_of[np.minimum(np.concatenate(symbols), len(self.code_of) - 1)]
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        sizes = np.minimum(BLOCK, lengths[owner] - nth * BLOCK)
        order = np.argsort(-sizes, kind="stable")
        owner, sizes = owner[order], sizes[order]
        starts = (np.cumsum(lengths) - lengths)[owner] + nth[order] * BLOCK
        state = np.zeros((len(self.restart), len(owner)), np.int64)
        count = np.zeros(state.shape, np.int32)
        for step, live in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
            code = codes[starts[:live] + step]
            found = self.ways.find(state[:, :live] * self.width + code)
            count[:, :live] += found == 0
            state[:, :live] = np.where(found == 0, self.restart.take(code, axis=1), found)
        phrases = np.stack([np.bincount(owner, c, len(texts)) for c in count], axis=1)
        return phrases * self.weights / lengths[:, None]


def sample_languages(labelled: DataFrame, key: Column, documents: int = 200, characters: int = 400) -> dict[str, str]:
    """For each language of the rows ``text, lang``, a sample of text to learn it from.

    About ``documents`` texts per language are drawn by a hash of ``key``, which makes the draw repeatable, and at most
    ``characters`` of each are used, from a place in the whole text that the hash chooses too, so that an opening which
    many texts share is not all that is learnt.  Rows without text or language are left out.  The sample is bounded
    by these two parameters and the number of languages, so it may pass through the driver.
    """
    rows = labelled.where("text is not null and lang is not null").withColumn("draw", F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents / n))])
    places = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    part = F.substring("text", (F.pmod(F.xxhash64(key, F.lit("place")), places) + 1).cast("int"), F.lit(characters))
    drawn = rows.where(F.col("draw") < share[F.col("lang")]).select("lang", "draw", part.alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(drawn.collect(), key=lambda r: (r.lang, r.draw, r.text)):
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: " ".join(texts) for lang, texts in samples.items()}


def identify_languages(docs: DataFrame, samples: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, from the whole text and nothing else.

    ``lang_pred`` is ``und`` with score 0 where the text is NULL or has no letter, or no language was learnt.  The score
    is how much lower the best estimate lies than the next, from 0 (a tie, which the first language in name order wins)
    to 1; with a single language it is 1.  Columns of ``docs`` with the new names are replaced.
    """
    added = ["lang_pred", "lang_score"]
    columns = [c for c in docs.columns if c not in added]
    docs, text_at = docs.select(*columns), columns.index(text_col)
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    names = sorted(samples)
    # Spark drops a broadcast from a Python process when later tasks don't use it, so the tables hold no memory after this.
    sent = docs.sparkSession.sparkContext.broadcast(PhraseTables([samples[name] for name in names]) if names else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                texts = part.column(text_at).to_pylist()
                known = [i for i, t in enumerate(texts) if names and t and any(map(str.isalpha, t))]
                lang, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    bits = sent.value.entropies([texts[i] for i in known])
                    best, ranked = bits.argmin(axis=1), np.sort(bits, axis=1)
                    sure = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else np.ones(len(known))
                    for i, b, s in zip(known, best, sure, strict=True):
                        lang[i], score[i] = names[b], float(s)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lang), pa.array(score, pa.float64())], names=schema.names)

    return docs.mapInArrow(identify, schema)

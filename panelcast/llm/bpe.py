"""Byte-pair encoding and decoding with a published vocabulary of the word-end kind.

Merges are found with a segment tree over the ranks of adjacent pairs.  Its root
names the leftmost pair of lowest rank; merging it changes at most three leaves,
each of which is updated in logarithmic time, until no pair can be merged.  So a
"word" of a million characters is hardly slower per character than a short one.
The trees of many ordinary words are kept side by side in one array and take
each step together; a very long word has a tree of its own.  Encoded words are
remembered in each Python process up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

REMEMBERED_WORDS = 500_000
_NEVER = 1 << 62
#: Characters that every Unicode version since 2010 classes alike; strings with others are split by the tokenizer library itself.
_UNCOMMON = re.compile("[^\\x00-\\u0377\\u0400-\\u0527\\u2000-\\u2064\\u20a0-\\u20b8]")
#: What ``str.split`` takes for blanks and the vocabulary does not, and the blanks that both know.
_CONTROLS, _BLANKS = re.compile("[\\x1c-\\x1f]"), re.compile("[^\\S\\x1c-\\x1f]+")
#: Trees of more leaves are worked through one at a time.
_SHARED_LEAVES = 64
_SHARED_WORDS = 8192


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairTable:
    """The merges of a vocabulary as sorted arrays, for looking up many pairs at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        self.merges = merges
        ranked = sorted((a << 32 | b, rank) for (a, b), (rank, _) in merges.items())
        self.keys, self.ranks = np.array([*ranked, (_NEVER, 0)], np.int64).T.copy()
        self.merged = np.zeros(max((rank for rank, _ in merges.values()), default=0) + 1, np.int64)
        for rank, new in merges.values():
            self.merged[rank] = new

    def leaves(self, a: np.ndarray, b: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Rank and position of each pair as one number; an id of -1 joins with nothing."""
        keys = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at] * size + places, _NEVER)

    def merge_words(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """What ``merge_pairs`` makes of each word, as little-endian 32-bit integers; ``ids`` holds all words in a row."""
        out = [b""] * len(lengths)
        starts = np.cumsum(lengths) - lengths
        sizes = np.left_shift(1, np.frexp(lengths)[1])
        for size in np.unique(sizes).tolist():
            chosen, places = np.flatnonzero(sizes == size), np.arange(size)
            if size > _SHARED_LEAVES:
                for i in chosen.tolist():
                    word = ids[starts[i] : starts[i] + lengths[i]].tolist()
                    out[i] = np.array(merge_pairs(word, self.merges), "<u4").tobytes()
                continue
            for begin in range(0, len(chosen), _SHARED_WORDS):
                part = chosen[begin : begin + _SHARED_WORDS]
                within = np.minimum(starts[part, None] + places, len(ids) - 1)
                merged = self._merge_alike(np.where(places < lengths[part, None], ids[within], -1))
                left = merged >= 0
                joined = merged[left].astype("<u4").tobytes()
                cuts = [0, *(4 * np.cumsum(left.sum(axis=1))).tolist()]
                for i, first, end in zip(part.tolist(), cuts, cuts[1:]):
                    out[i] = joined[first:end]
        return out

    def _merge_alike(self, ids: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``ids``, where -1 marks free places; the last place is always free."""
        words, size = ids.shape
        places = np.arange(size)
        after, before = np.tile((places + 1) % size, (words, 1)), np.tile((places - 1) % size, (words, 1))
        tree = np.full((words, 2 * size), _NEVER, np.int64)
        tree[:, size:-1] = self.leaves(ids[:, :-1], ids[:, 1:], places[:-1], size)
        level = size // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        live = np.arange(words)
        while True:
            live = live[tree[live, 1] != _NEVER]
            if not len(live):
                break
            rank, at = np.divmod(tree[live, 1], size)
            gone, prior = after[live, at], before[live, at]
            follower = after[live, gone]
            ids[live, at] = new = self.merged[rank]
            ids[live, gone] = -1
            after[live, at], before[live, follower] = follower, at
            tree[live, size + gone] = _NEVER
            tree[live, size + at] = self.leaves(new, ids[live, follower], at, size)
            tree[live, size + prior] = self.leaves(ids[live, prior], new, prior, size)
            nodes = size + np.stack([gone, at, prior])
            while nodes[0, 0] > 1:
                nodes //= 2
                tree[live, nodes] = np.minimum(tree[live, 2 * nodes], tree[live, 2 * nodes + 1])
        return ids


class WordEncoder(dict):
    """Encodes texts; as a mapping it holds the ids of stretches without blanks, as little-endian 32-bit integers.

    The vocabulary drops blanks and never joins across them, so a text's ids are those of its stretches in a row.
    It must have a token for every byte.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.library = Tokenizer.from_file(path)
        self.pairs = PairTable({(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])})
        self.letters = _byte_letters()
        self.inner, self.last = np.zeros((2, 512), np.int64)
        for letter in self.letters.values():
            self.inner[ord(letter)], self.last[ord(letter)] = vocab[letter], vocab[letter + end]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: np.array(i, "<u4").tobytes() for t, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.find_pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        names = {i: t for t, i in [*vocab.items(), *special.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        stretches = [_BLANKS.split(t) if _CONTROLS.search(t) else t.split() for t in texts]
        self._learn(set(chain.from_iterable(stretches)))
        return [b"".join(map(self.__getitem__, s)) for s in stretches]

    def _learn(self, stretches: set[str]) -> None:
        """Make sure that all ``stretches`` are in the mapping."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
        new = {s: self._cut(s) for s in stretches.difference(self)}
        unknown = [*set(chain.from_iterable(new.values())).difference(self.pieces, self.special)]
        self.pieces.update(zip(unknown, self._encode_pieces(unknown), strict=True))
        self.pieces.update(self.special)
        for stretch, pieces in new.items():
            self[stretch] = b"".join(map(self.pieces.__getitem__, pieces))

    def _cut(self, stretch: str) -> Iterable[str]:
        """Special tokens, and pre-tokens whose bytes are written as printable characters."""
        if "<|" not in stretch:
            return self._cut_plain(stretch)
        parts = self.split_special.split(stretch)
        return [*chain.from_iterable([p] if i % 2 else self._cut_plain(p) for i, p in enumerate(parts))]

    def _cut_plain(self, text: str) -> list[str]:
        if text.isascii() and text.isprintable():
            return self.find_pieces(text.lower())
        if _UNCOMMON.search(text):
            return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return ["".join([self.letters[b] for b in p.encode()]) for p in self.find_pieces(text)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(p) for p in pieces])
        last = np.cumsum(lengths) - 1
        ids = self.inner[letters]
        ids[last] = self.last[letters[last]]
        return self.pairs.merge_words(ids, lengths)


def merge_pairs(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merges to a sequence of ids, lowest rank first and leftmost among equals.

    ``merges`` gives the rank and the new id of each pair.  Leaf ``i`` of the tree holds rank and position of the pair
    that begins at ``i``, every other node the smaller of its children.
    """
    count = len(ids)
    if count < 2:
        return ids
    find = merges.get
    size = 1 << (count - 1).bit_length()
    tree = [_NEVER] * (2 * size)
    for i in range(count - 1):
        if found := find((ids[i], ids[i + 1])):
            tree[size + i] = found[0] * size + i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
    while (top := tree[1]) != _NEVER:
        at = top % size
        gone, prior = after[at], before[at]
        ids[at] = new = find((ids[at], ids[gone]))[1]
        ids[gone] = -1
        follower = after[at] = after[gone]
        changed = [(size + gone, _NEVER)]
        if follower < count:
            before[follower] = at
            found = find((new, ids[follower]))
            changed.append((size + at, found[0] * size + at if found else _NEVER))
        else:
            changed.append((size + at, _NEVER))
        if prior >= 0:
            found = find((ids[prior], new))
            changed.append((size + prior, found[0] * size + prior if found else _NEVER))
        for node, value in changed:
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    return [i for i in ids if i >= 0]


_encoders: dict[str, WordEncoder] = {}


def shipped_encoder(name: str) -> WordEncoder:
    """The encoder of a vocabulary file sent with ``addFile``, built once in each Python process."""
    if name not in _encoders:
        _encoders[name] = WordEncoder(SparkFiles.get(name))
    return _encoders[name]


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(encoded), "<i4")
    offsets = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The texts of lists of ids.  A vocabulary without a decoder writes its tokens with one space between them."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.flatten())), " ")


def _with_columns(docs: DataFrame, vocabulary: str, source: str, new: T.StructField, make) -> DataFrame:
    name = os.path.basename(vocabulary)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    docs = docs.drop(new.name)
    schema, at = T.StructType([*docs.schema, new]), docs.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shipped_encoder(name)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, make(part.column(at), encoder)], names=schema.names)

    return docs.mapInArrow(add, schema)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text; a NULL or empty text has an empty list.

    ``vocabulary`` is a tokenizer file in JSON.  Strings of its special tokens count as those tokens.
    An existing column ``token_ids`` is replaced.
    """
    field = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    return _with_columns(docs, vocabulary, text_col, field, lambda texts, e: _id_lists(e.encode([t or "" for t in texts.to_pylist()])))


def decode_texts(docs: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of each list of ids, special tokens included; a NULL list gives an empty text."""
    field = T.StructField("decoded", T.StringType())

    def decode(ids: pa.ListArray, encoder: WordEncoder) -> pa.Array:
        whole = pa.array([i or [] for i in ids.to_pylist()], pa.list_(pa.int32())) if ids.null_count or ids.offset else ids
        return decode_ids(whole, encoder.tokens)

    return _with_columns(docs, vocabulary, ids_col, field, decode)

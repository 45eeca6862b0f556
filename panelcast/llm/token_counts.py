"""Token counts under a unigram model, with one trie of words for the dynamic program.

White space is text as well: the vocabulary writes a line break as a piece of its
own and runs of spaces as one piece.  Texts are cut only where no piece can cross,
before a space that follows another character, a line break or a tab.

The best segmentation of a word into vocabulary pieces is found left to right: a
prefix's best score depends on its own letters alone.  Distinct words are put in a
trie, each node gets its best score and piece count from the nodes above it,
and so a prefix that many words share is scored once.  The count at a word's last
node is kept for as long as the process runs, up to a fixed number of words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

REMEMBERED_WORDS = 500_000
WORD_START = "▁"
#: Characters that no piece holds; a word that begins with one follows its predecessor without a space.
BREAKS = ("\n", "\t")
_FURTHER_SPACE = re.compile(" (?<=  )")


def cut_words(text: str) -> list[str]:
    """The words of a text with all its white space; ``spell_word`` of each, joined, gives the whole text.

    The first space before a word is left out, further ones are written as word starts.
    """
    if not text:
        return []
    if text[0] == " " or "  " in text:
        text = _FURTHER_SPACE.sub(WORD_START, " " + text)[1:]
    for mark in BREAKS:
        text = text.replace(mark, " " + mark)
    return text.split(" ")


def spell_word(word: str) -> str:
    """A word as the vocabulary spells it, with a word start for each space."""
    return word if word.startswith(BREAKS) else WORD_START + word


class WordCounter(dict):
    """Maps a word to the number of pieces in its best segmentation.

    The vocabulary lists pieces by falling frequency, so a piece's probability is taken as proportional to one over its
    rank.  A character that no piece covers is written in bytes, each as rare as the last piece.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
        total = log(sum(1 / r for r in range(1, len(pieces) + 1)))
        self.scores = {piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)}
        self.longest = max(map(len, pieces))
        #: The longest piece that ends in the given two letters.
        self.reach: dict[str, int] = {}
        for piece in pieces:
            self.reach[piece[-2:]] = max(self.reach.get(piece[-2:], 1), len(piece))
        self.rarest = -log(len(pieces) + 1) - total

    def count(self, texts: list[list[str]]) -> list[int]:
        """The number of pieces of each text, given as the words that ``cut_words`` makes of it."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self._add({w for words in texts for w in words if w not in self})
        return [sum(map(self.__getitem__, words)) for words in texts]

    def _add(self, words: set[str]) -> None:
        """Keep the piece count of each word; sorted words are a depth-first walk of their trie, with scores for the nodes above."""
        above, score, count = "", [0.0], [0]
        for word in sorted(words):
            text, shared = spell_word(word), 0
            for one, other in zip(text, above, strict=False):
                if one != other:
                    break
                shared += 1
            del score[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                letter = text[end - 1]
                size = 1 if letter < "\x80" else len(letter.encode("utf-8", "surrogatepass"))
                best, fewest = score[-1] + self.rarest * size, count[-1] + size
                for start in range(max(0, end - self.reach.get(text[max(0, end - 2) : end], 1)), end):
                    own = self.scores.get(text[start:end])
                    if own is not None:
                        total, pieces = score[start] + own, count[start] + 1
                        if total > best or (total == best and pieces < fewest):
                            best, fewest = total, pieces
                score.append(best)
                count.append(fewest)
            self[word], above = count[-1], text


_counters: dict[str, WordCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text, words being separated by blanks.

    Tokens cover the white space too.  NULL and empty texts have none of either, blank texts have no words.  Columns of ``docs`` with the new names are replaced.
    """
    added = ["n_words", "n_tokens"]
    name = os.path.basename(vocabulary)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    docs = docs.drop(*added)
    text_at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema, *[T.StructField(c, T.LongType()) for c in added]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(name) or _counters.setdefault(name, WordCounter(SparkFiles.get(name)))
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                texts = [t or "" for t in part.column(text_at).to_pylist()]
                new = [pa.array([len(t.split()) for t in texts], pa.int64()), pa.array(counter.count([cut_words(t) for t in texts]), pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)

    return docs.mapInArrow(count, schema)

"""Phrases whose words stand together more often than chance, by joining sorted occurrence relations.

The relation of length k holds, for each document, where phrases of k words occur that are frequent in its language: a
row of ids in text order, with 0 where no frequent phrase begins and between pieces.  Joining it with itself at adjacent
positions gives the occurrences of k+1 words, since both of their parts must be frequent.  They are counted, and only
those of frequent phrases go into the next relation, which is stored before the next length begins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import BLANK_SEPARATED, hash_words, in_slices, mix
from panelcast.sources.storage import new_run_root, persist_and_reload

#: Up to this many frequent phrases go to every task (10 bytes each); more are joined with the occurrences instead.
SENT_PHRASES = 4_000_000
#: Occurrences that a task counts at a time.
COUNTED = 2_000_000
PIECE_ENDS = r"[.,;:!?\n\x0b\f\r]"
NO_LANGUAGE = "und"
ODD = np.uint64(0x9E3779B97F4A7C15)


def _pieces(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts (column 1), and each text's first piece with one more entry at the end."""
    found = pc.split_pattern_regex(batch.column(1).cast(pa.large_string()).fill_null(""), PIECE_ENDS)
    offsets = found.offsets.to_numpy()
    return found.flatten(), offsets - offsets[0]


def _word_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Ids of all words, which differ between languages (column 0); the first word of each piece; the first piece of each text; the pieces."""
    pieces, first_piece = _pieces(batch)
    words, first = hash_words(pieces, BLANK_SEPARATED)
    languages = hash_words(batch.column(0), np.ones(256, bool))[0]
    return mix(words ^ np.repeat(languages * ODD, np.diff(first[first_piece]))), first, first_piece, pieces


def _count(found: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """A task that counts the ids that ``found`` sees in its batches, a bounded number at a time; with each goes the mark of its row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in in_slices(batches):
            waiting.append(found(batch))
            size += len(waiting[-1][0])
            if size >= COUNTED:
                yield _totals(waiting)
                waiting, size = [], 0
        if size:
            yield _totals(waiting)

    return count


def _totals(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ids, marks = map(np.concatenate, zip(*waiting, strict=True))
    phrases, at, n = np.unique(ids, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(n), pa.array(marks[at])], ["phrase", "n", "mark"])


def _frequent(relation: DataFrame, found: Callable, least: int) -> DataFrame:
    """``phrase, n, mark`` of the frequent phrases; rows with that mark hold the phrase, and they alone describe it in the next step."""
    counts = relation.mapInArrow(_count(found), "phrase long, n long, mark short").groupBy("phrase")
    return counts.agg(F.sum("n").alias("n"), F.min("mark").alias("mark")).where(F.col("n") >= least)


def _marks(batch: pa.RecordBatch, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(batch.column(batch.schema.get_field_index("mark")).to_numpy(), sizes)


def _words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, first, first_piece, _ = _word_ids(batch)
    return words, _marks(batch, np.diff(first[first_piece]))


def _pairs_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    joined, ends = _joined(batch)
    held = joined != 0
    return joined[held], _marks(batch, np.diff(ends, prepend=0))[held]


def _rows(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends])), pa.array(ids.view(np.int64))).cast(pa.list_(pa.int64()))


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the phrases that two adjacent occurrences make, 0 where there are none, and where each row ends.

    Every row ends with a 0, so no phrase runs on into the next row.
    """
    column = batch.column(batch.schema.get_field_index("phrases"))
    ids = column.flatten().to_numpy().view(np.uint64)
    both = np.zeros(len(ids), np.uint64)
    at = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0)) if len(ids) else np.empty(0, np.int64)
    both[at] = mix(ids[at] * ODD + ids[at + 1])
    offsets = column.offsets.to_numpy()
    return both, offsets[1:] - offsets[0]


def _first_seen(ids: np.ndarray, seen: set) -> np.ndarray:
    """Positions at which a task meets an id for the first time."""
    values, at = np.unique(ids, return_index=True)
    fresh = [n for n, value in enumerate(values.tolist()) if value and value not in seen]
    seen.update(values[fresh].tolist())
    return at[fresh]


def _keep(ids: np.ndarray, marks: np.ndarray, frequent: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with 0 in place of those that are not frequent, and those that their own rows describe."""
    if frequent is None:
        return ids, ids
    known, describers = frequent
    if not len(known):
        return np.zeros_like(ids), np.zeros_like(ids)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    kept = np.where(known[at] == ids, ids, np.uint64(0))
    return kept, np.where(describers[at] == marks, kept, np.uint64(0))


def _sent(frequent: DataFrame, n: int):
    """The frequent ids, sorted, and their marks on the way to all tasks; None where there are too many."""
    if n > SENT_PHRASES:
        return None
    table = frequent.select("phrase", "mark").toArrow()
    ids = table["phrase"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    return frequent.sparkSession.sparkContext.broadcast((ids[order], table["mark"].to_numpy()[order]))


def _semi_join(relation: DataFrame, frequent: DataFrame, path: str) -> DataFrame:
    """``relation`` with 0 in place of every phrase that is not frequent, by a join on the phrase."""
    rows = persist_and_reload(relation.sparkSession, relation.withColumn("row", F.monotonically_increasing_id()), path)
    places = rows.select("row", F.size("phrases").alias("size"), F.posexplode("phrases").alias("at", "phrase")).where(F.col("phrase") != 0)
    kept = places.join(frequent.select("phrase"), "phrase", "left_semi").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", "phrase"))).alias("kept"))
    phrases = F.transform("phrases", lambda _, at: F.coalesce(F.col("kept")[at], F.lit(0).cast("long")))
    return rows.join(kept, "row", "left").withColumn("phrases", phrases).drop("row", "kept")


def _word_relation(texts: DataFrame, frequent: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The relation of single words and the table ``phrase, lang, word`` of the frequent ones."""
    sent = _sent(frequent, frequent.count())
    schema = "lang string, n_words long, mark short, phrases array<long>, fresh array<struct<phrase: long, word: string>>"

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in in_slices(batches):
            words, first, first_piece, pieces = _word_ids(batch)
            kept, described = _keep(words, _marks(batch, np.diff(first[first_piece])), sent.value if sent else None)
            piece_of = np.repeat(np.arange(len(pieces)), np.diff(first))
            ids = np.zeros(len(words) + len(pieces), np.uint64)
            ids[np.arange(len(words)) + piece_of] = kept
            new = np.sort(_first_seen(described, seen))
            texts_of = {p: re.findall(rb"[^ \t]+", pieces[p].as_py().encode().lower()) for p in np.unique(piece_of[new]).tolist()}
            fresh = [[] for _ in range(batch.num_rows)]
            rows = np.searchsorted(first_piece, piece_of[new], "right") - 1
            for row, at, piece in zip(rows.tolist(), new.tolist(), piece_of[new].tolist(), strict=True):
                fresh[row].append({"phrase": int(kept[at].view(np.int64)), "word": texts_of[piece][at - first[piece]].decode()})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first[first_piece])), batch.column(2), _rows(ids, first[first_piece[1:]] + first_piece[1:]),
                 pa.array(fresh, pa.list_(pa.struct([("phrase", pa.int64()), ("word", pa.string())])))], ["lang", "n_words", "mark", "phrases", "fresh"])

    relation = persist_and_reload(texts.sparkSession, texts.mapInArrow(relate, schema), path)
    names = relation.select("lang", F.explode("fresh").alias("f")).select("f.phrase", "lang", "f.word").distinct()
    return relation.drop("fresh") if sent else _semi_join(relation.drop("fresh"), frequent, f"{path}_all"), names


def _next_relation(relation: DataFrame, frequent: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The relation of phrases one word longer, and the table ``phrase, head, tail`` of their parts without the last and the first word."""
    sent = _sent(frequent, frequent.count())
    part = pa.struct([("phrase", pa.int64()), ("head", pa.int64()), ("tail", pa.int64())])

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in in_slices(batches):
            joined, ends = _joined(batch)
            kept, described = _keep(joined, _marks(batch, np.diff(ends, prepend=0)), sent.value if sent else None)
            before = batch.column(0).flatten().to_numpy()
            at = np.sort(_first_seen(described, seen))
            row = np.searchsorted(ends, at, "right")
            parts = pa.StructArray.from_arrays([pa.array(kept[at].view(np.int64)), pa.array(before[at]), pa.array(before[at + 1])], fields=list(part))
            offsets = pa.array(np.searchsorted(row, np.arange(len(ends) + 1)), pa.int32())
            out = pa.RecordBatch.from_arrays([_rows(kept, ends), batch.column(1), pa.ListArray.from_arrays(offsets, parts)], ["phrases", "mark", "fresh"])
            yield out.filter(pa.array(np.add.reduceat(np.append(kept != 0, False), np.concatenate([[0], ends[:-1]])) > 0) if len(ends) else pa.array([], pa.bool_()))

    schema = "phrases array<long>, mark short, fresh array<struct<phrase: long, head: long, tail: long>>"
    longer = persist_and_reload(relation.sparkSession, relation.select("phrases", "mark").mapInArrow(relate, schema), path)
    parts = longer.select(F.explode("fresh").alias("f")).select("f.*").distinct()
    return longer.drop("fresh") if sent else _semi_join(longer.drop("fresh"), frequent, f"{path}_all"), parts


def find_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in a language, with how strongly their words attract each other.

    Returns ``lang, phrase`` (words joined by a space), ``a`` (occurrences), ``l`` and ``r`` (occurrences of the parts before and after the
    cut), ``n`` (words of the language in all) and ``score``: ``1000 a n / (l r)`` rounded down, for the cut where it is lowest (ties: the
    first such cut).  A phrase is left out when a phrase one word longer holds it and is as frequent.

    ASCII letters are lower-cased.  Texts fall into pieces at ``. , ; : ! ?`` and line breaks, pieces into words at spaces and tabs; phrases
    stay within a piece.  NULL and empty texts have no words; documents without a language form the language ``und``.  Repeated rows count
    each time.  Words are told apart by 64-bit hashes.  An empty table gives no rows.
    """
    root = new_run_root(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("mark", F.pmod(F.xxhash64("text"), F.lit(1 << 15)).cast("short"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return persist_and_reload(docs.sparkSession, frame, f"{root}/{name}")

    counts = stored(_frequent(texts, _words_of, least), "frequent_1")
    relation, names = _word_relation(texts, counts, f"{root}/relation_1")
    sizes = relation.groupBy("lang").agg(F.sum("n_words").alias("total"))
    none = F.array().cast("array<long>")
    known = stored(counts.drop("mark").join(names, "phrase").select("phrase", "n", "lang", "word", F.col("word").alias("last"), none.alias("lefts"), none.alias("rights")), "phrases_1")
    every = None
    for length in range(2, longest + 1):
        counts = stored(_frequent(relation, _pairs_of, least), f"frequent_{length}")
        relation, parts = _next_relation(relation, counts, f"{root}/relation_{length}")
        head = known.select(F.col("phrase").alias("head"), "lang", "word", F.array_append("lefts", F.col("n")).alias("lefts"))
        tail = known.select(F.col("phrase").alias("tail"), "last", F.array_prepend("rights", F.col("n")).alias("rights"))
        longer = counts.join(parts, "phrase").join(head, "head").join(tail, "tail")
        longer = stored(longer.select("phrase", "n", "lang", F.concat_ws(" ", "word", "last").alias("word"), "last", "lefts", "rights", "head", "tail"), f"phrases_{length}")
        every = longer if every is None else every.unionByName(longer)
        known = longer
    within = every.select(F.explode(F.array("head", "tail")).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer_n"))
    alone = every.join(within, "phrase", "left").where(F.col("longer_n").isNull() | (F.col("longer_n") < F.col("n"))).join(F.broadcast(sizes), "lang")
    wide = "decimal(38,0)"
    cut = F.expr(f"""array_min(transform(lefts, (l, i) -> struct(
        CAST(1000 AS {wide}) * CAST(n AS decimal(18,0)) * CAST(total AS decimal(18,0)) div (CAST(l AS decimal(19,0)) * CAST(rights[i] AS decimal(19,0))) AS score,
        i AS at, l AS l, rights[i] AS r)))""")
    scored = alone.withColumn("cut", cut)
    return scored.select("lang", F.col("word").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def strongest_phrases(docs: DataFrame, k: int = 2000, **options) -> DataFrame:
    """The first ``k`` phrases of each language with their ``rank``: by score, then by occurrences, then in the order of their UTF-8 bytes."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # A language's phrases are thinned in slices before one task ranks those that remain.
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(F.desc("score"), F.desc("a"), "phrase")
    thinned = find_phrases(docs, **options).withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= k)
    ranked = thinned.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

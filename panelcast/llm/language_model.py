"""Scores of whole texts under a hierarchical Pitman-Yor model of words.

Every word has a restaurant: its customers are the words that follow it, seated at tables by the Chinese restaurant
process.  Every new table sends a customer to the parent restaurant that all contexts share, so what one context has not
seen is taken from all of them.

Seating is sampled by Gibbs: in every sweep the customers of a dish leave their tables and sit down again, given the
tables of all other dishes.  Restaurants are spread over Spark tasks, those of the most frequent words over many tasks
each.  They are seated twice, each time given what the parent holds of the round before; predictive probabilities are
averaged over the sweeps of the last round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import BLANK_SEPARATED, hash_words, in_slices, mix
from panelcast.sources.storage import new_run_root, persist_and_reload

#: The most frequent words, whose restaurants are spread over tasks in ``SPREAD`` pieces each; any other lies in one task.
CONTEXTS = 1024
SPREAD = 64
#: The most words whose counts go to every task (16 bytes each); rarer words are joined with the texts.
LISTED = 1 << 20
SWEEPS, BURN_IN = 6, 2
STRENGTH = 1.0
#: Takes the place of a word at the end of a text.
END = np.uint64(1)
COUNTED = 4_000_000
#: Texts that are cut into words together, and bytes of text per group of restaurants.
SLICE = 2048
GROUP_BYTES = 6_000_000
#: Marks the hash of a word that is not listed.
FAR = np.uint64(1 << 63)
PAIR_COLUMNS = ["part", "slice", "contexts", "lengths", "words", "far", "texts", "about"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """63-bit word hashes of all texts with ``END`` after each text, and the index of each text's first token (one more entry at the end)."""
    words, first = hash_words(texts, BLANK_SEPARATED)
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(first))] = words & ~FAR
    return out, first + np.arange(len(first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = []
    for batch in in_slices(batches, SLICE):
        waiting.append(_tokens(batch.column(0))[0])
        if sum(map(len, waiting)) >= COUNTED:
            yield _totals(waiting)
            waiting = []
    if waiting:
        yield _totals(waiting)


def _totals(waiting: list[np.ndarray]) -> pa.RecordBatch:
    words, n = np.unique(np.concatenate(waiting), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


@dataclass
class Vocabulary:
    """The listed words, sorted by hash, with their training counts, and the places of the most frequent ones."""

    words: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training counts (0: not listed) and keys: a listed word's place, or the hash of another with its top bit set."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), words | FAR
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.counts[at], 0), np.where(known, at.astype(np.uint64), words | FAR)


def _discount(counts: np.ndarray, weights: np.ndarray | int = 1) -> float:
    """The discount that singletons and pairs among the counts suggest."""
    ones, twos = np.sum((counts == 1) * weights), np.sum((counts == 2) * weights)
    return float(np.clip(ones / max(ones + 2 * twos, 1), 0.1, 0.9))


def seat(customers: np.ndarray, elsewhere: np.ndarray, base: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish one after another and return how many tables they take.

    ``elsewhere``: tables of the restaurant's other dishes; ``base``: the parent's probability of the dish.  After 64
    customers of a dish, groups of a sixteenth of those seated sit down at once.
    """
    tables = np.minimum(customers, 1)
    seated, open_dishes = 1, np.flatnonzero(customers > 1)
    while len(open_dishes):
        group = max(1, seated // 16) if seated >= 64 else 1
        fresh = (STRENGTH + discount * (elsewhere[open_dishes] + tables[open_dishes])) * base[open_dishes]
        joined = seated - discount * tables[open_dishes]
        tables[open_dishes] += rng.binomial(np.minimum(group, customers[open_dishes] - seated), fresh / (fresh + joined))
        seated += group
        open_dishes = open_dishes[customers[open_dishes] > seated]
    return tables


@dataclass
class Restaurants:
    """Counts of word pairs: ``n`` customers of dish ``word`` in restaurant ``context``, an index into ``customers``.

    ``elsewhere`` holds the tables that a restaurant has in other tasks.  A pair of other texts than the training ones has no customers.
    """

    context: np.ndarray
    word: np.ndarray
    n: np.ndarray
    customers: np.ndarray
    elsewhere: np.ndarray

    def taken(self, tables: np.ndarray) -> np.ndarray:
        return self.elsewhere + np.bincount(self.context, tables, len(self.customers))

    def sample(self, base: np.ndarray, discount: float, seed: int, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> tuple[np.ndarray, np.ndarray]:
        """Tables of each pair after the last sweep, and their mean over the sweeps after ``burn_in``; ``base``: the parent's probability of each pair's word."""
        rng = np.random.default_rng([seed, 20240229])
        tables = np.minimum(self.n, 1)
        mean, many = np.zeros(len(tables)), np.flatnonzero(self.n > 1)
        for sweep in range(sweeps):
            others = self.taken(tables)[self.context[many]] - tables[many]
            tables[many] = seat(self.n[many], others, base[many], discount, rng)
            if sweep >= burn_in:
                mean += tables
        return tables, mean / (sweeps - burn_in)

    def probabilities(self, tables: np.ndarray, base: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each pair's word after its context, and the share of the context that goes to the parent."""
        size = STRENGTH + self.customers
        passed = ((STRENGTH + discount * self.taken(tables)) / size)[self.context]
        return (self.n - discount * tables) / size[self.context] + passed * base, passed


def sample_parent(sent: np.ndarray, base: np.ndarray, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> np.ndarray:
    """Mean probability of each dish in the parent restaurant, given the customers that all contexts have ``sent``."""
    rng = np.random.default_rng(20240302)
    discount, tables, mean = _discount(sent), np.minimum(sent, 1), np.zeros(len(sent))
    for sweep in range(sweeps):
        tables = seat(sent, tables.sum() - tables, base, discount, rng)
        if sweep >= burn_in:
            mean += (sent - discount * tables + (STRENGTH + discount * tables.sum()) * base) / (STRENGTH + sent.sum())
    return mean / (sweeps - burn_in)


def sample_rare(counts: np.ndarray, words: np.ndarray, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> np.ndarray:
    """Mean probability of one word seen ``counts`` times among all rare ones, last that of an unseen word; ``words``: how many have each count."""
    rng = np.random.default_rng(20240301)
    base, discount = 1 / (words.sum() + 1), _discount(counts, words)
    tables, mean = np.minimum(counts, 1), np.zeros(len(counts) + 1)
    for sweep in range(sweeps):
        tables = seat(counts, (tables * words).sum() - tables, np.full(len(counts), base), discount, rng)
        if sweep >= burn_in:
            fresh = (STRENGTH + discount * (tables * words).sum()) * base
            mean += np.append(counts - discount * tables, 0) + fresh
    return mean / ((sweeps - burn_in) * (STRENGTH + (counts * words).sum()))


def _send_pairs(docs: DataFrame, vocabulary: Vocabulary, scale: float, groups: int) -> RDD:
    """Every word of every text with the word before it, in the group of restaurants that its context belongs to.

    A record holds a slice of texts: ``(group, (slice, contexts, run lengths, words, hashes of words not listed, texts, None))``.  Texts are numbered
    within their slice, those to learn from with the top bit set.  One more record per slice describes its texts.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, task = sent.value, TaskContext.get().partitionId() << 32
        for number, batch in enumerate(in_slices(batches, SLICE)):
            tokens, first = _tokens(batch.column(1))
            n, word = vocabulary.look_up(tokens)
            context = np.empty(len(word), np.uint64)
            context[1:] = word[:-1]
            context[first[:-1]] = vocabulary.look_up(np.array([END]))[1]
            text = np.repeat(np.arange(batch.num_rows) | batch.column(2).to_numpy(zero_copy_only=False).astype(int) << 15, np.diff(first)).astype(np.uint16)
            spread = np.isin(context, vocabulary.frequent)
            place = mix(context * np.uint64(2 * SPREAD) + np.where(spread, mix(word) % np.uint64(SPREAD) + np.uint64(1), np.uint64(0)))
            order = np.argsort(place)
            ends = np.searchsorted((place[order] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), np.arange(groups + 1))
            context, word, text = context[order], word[order], text[order]
            rows = []
            for group, (begin, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                if begin < end:
                    c, w = context[begin:end], word[begin:end]
                    runs = np.flatnonzero(np.append(True, c[1:] != c[:-1]))
                    far = w >= FAR
                    parts = (c[runs], np.diff(np.append(runs, end - begin)).astype(np.uint32), np.where(far, 2**32 - 1, w).astype(np.uint32), w[far], text[begin:end])
                    rows.append((group, task | number, *[p.tobytes() for p in parts], None))
            open_words = np.flatnonzero(n == 0)
            opened = np.searchsorted(open_words, first)
            sums = [np.add.reduceat(v, first[:-1]) for v in (n > 0, np.where(n > 0, np.log10(n + 0.5) - scale, 0))]
            about = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(opened, pa.int32()), pa.array(tokens[open_words].view(np.int64)))],
                ["id", "n_tokens", "n_known", "base_score", "open_words"])
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, about.schema) as writer:
                    writer.write_batch(about)
                rows.append((number % groups, task | number, *[None] * 5, out.getvalue().to_pybytes()))
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], PAIR_COLUMNS)

    schema = "part int, slice long, " + ", ".join(f"{c} binary" for c in PAIR_COLUMNS[2:])
    return docs.mapInArrow(send, schema).rdd.map(lambda r: (r[0], tuple(r[1:]))).partitionBy(groups, lambda group: group)


@dataclass
class Shared:
    """What all tasks know: the parent's probability of each listed word and of one word not listed, and the frequent contexts' customers and tables."""

    base: np.ndarray
    discount: float
    frequent: np.ndarray
    customers: np.ndarray
    tables: np.ndarray


@dataclass
class Group:
    """The restaurants of one group, with the pair and the text of each word; texts are numbered on over the slices."""

    restaurants: Restaurants
    frequent: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    slices: list[int]

    @classmethod
    def from_records(cls, records: list[tuple], shared: Shared) -> Group:
        context, word, text, slices = [], [], [], []
        for number, (which, contexts, lengths, words, far, texts, _) in enumerate(records):
            context.append(np.repeat(np.frombuffer(contexts, np.uint64), np.frombuffer(lengths, np.uint32)))
            own = np.frombuffer(words, np.uint32).astype(np.uint64)
            own[own == 2**32 - 1] = np.frombuffer(far, np.uint64)
            word.append(own)
            text.append(np.frombuffer(texts, np.uint16).astype(np.int64) + (number << 16))
            slices.append(which)
        context, word, text = map(np.concatenate, (context, word, text))
        _, first, pair = np.unique(mix(context) * np.uint64(3) + word, return_index=True, return_inverse=True)
        learnt = text & 1 << 15 != 0
        n = np.bincount(pair[learnt], minlength=len(first))
        names, context = np.unique(context[first], return_inverse=True)
        customers, elsewhere = np.bincount(context, n, len(names)), np.zeros(len(names))
        at = np.flatnonzero(np.isin(names, shared.frequent))
        frequent = np.full(len(names), -1)
        frequent[at] = np.searchsorted(shared.frequent, names[at])
        customers[at] = shared.customers[frequent[at]]
        elsewhere[at] = shared.tables[frequent[at]] - np.bincount(context, n > 0, len(names))[at]
        return cls(Restaurants(context, word[first], n, customers, np.maximum(elsewhere, 0)), frequent, pair, text & ~(1 << 15), slices)


def _seat_all(pairs: RDD, shared: Shared, sweeps: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Customers that all restaurants send to the parent, by listed word and for all others together; tables of the frequent contexts; and the discount."""
    sent, listed = pairs.context.broadcast(shared), len(shared.base) - 1

    def count(records: Iterator[tuple[int, tuple]]) -> Iterator[np.ndarray]:
        shared = sent.value
        total = np.zeros(listed + 1 + len(shared.frequent) + 2, np.int64)
        for group, found in groupby(records, lambda r: r[0]):
            found = [r for _, r in found if r[-1] is None]
            if found:
                own = Group.from_records(found, shared)
                pairs = own.restaurants
                word = np.minimum(pairs.word, np.uint64(listed)).astype(np.int64)
                tables = pairs.sample(shared.base[word], shared.discount, group, sweeps, sweeps - 1)[0] if sweeps else np.minimum(pairs.n, 1)
                total[: listed + 1] += np.bincount(word, tables, listed + 1).astype(np.int64)
                mine = own.frequent[pairs.context]
                total[listed + 1 : -2] += np.bincount(mine[mine >= 0], tables[mine >= 0], len(shared.frequent)).astype(np.int64)
                total[-2:] += np.sum(pairs.n == 1), np.sum(pairs.n == 2)
        yield total

    # A task takes up to 16 groups, so that fewer long rows of counts are added up.
    tasks = max(pairs.context.defaultParallelism, pairs.getNumPartitions() // 16)
    total = pairs.coalesce(tasks).mapPartitions(count).treeReduce(np.add, 3)
    return total[: listed + 1], total[listed + 1 : -2], _discount(np.array([1, 2]), total[-2:])


def _score_pairs(pairs: RDD, shared: Shared) -> RDD:
    """Per slice of texts: what each group of restaurants adds to their scores, and the description of the texts.

    A word that is not listed and new to its context is scored but for its share among all such words.
    """
    sent, listed = pairs.context.broadcast(shared), len(shared.base) - 1

    def score(records: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, tuple]]:
        shared = sent.value
        for group, found in groupby(records, lambda r: r[0]):
            tokens = []
            for _, record in found:
                if record[-1] is None:
                    tokens.append(record)
                else:
                    yield record[0], (record[-1],)
            if not tokens:
                continue
            own = Group.from_records(tokens, shared)
            known = own.restaurants
            base = shared.base[np.minimum(known.word, np.uint64(listed)).astype(np.int64)]
            chance, passed = known.probabilities(known.sample(base, shared.discount, group)[1], base, shared.discount)
            fresh = (known.n == 0) & (known.word >= FAR)
            value = np.log10(np.where(fresh, passed, chance))
            held, which = np.unique(own.text, return_inverse=True)
            total = np.bincount(which, value[own.pair]).astype(np.float32)
            at = np.flatnonzero(fresh[own.pair])
            at = at[np.argsort(own.text[at], kind="stable")]
            ends = np.arange(len(own.slices) + 1) << 16
            for name, a, b, c, d in zip(own.slices, *[e for cut in (np.searchsorted(held, ends), np.searchsorted(own.text[at], ends)) for e in (cut[:-1], cut[1:])], strict=True):
                yield name, ((held[a:b] & 0xFFFF).astype(np.uint16), total[a:b],
                             (own.text[at[c:d]] & 0xFFFF).astype(np.uint16), known.word[own.pair[at[c:d]]] & ~FAR)

    return pairs.mapPartitions(score)


def _add_up(found: tuple[int, list[tuple]]) -> Iterator[tuple]:
    """One row per text of a slice: its description, the sum of its score, and its words that are neither listed nor known to their context."""
    about = next(pa.ipc.open_stream(part[0]).read_all() for part in found[1] if len(part) == 1)
    score, fresh = np.zeros(about.num_rows), [[] for _ in range(about.num_rows)]
    for texts, values, open_texts, words in (part for part in found[1] if len(part) > 1):
        score[texts] += values
        for text, word in zip(open_texts.tolist(), words.view(np.int64).tolist(), strict=True):
            fresh[text].append(word)
    yield from zip(*[c.to_pylist() for c in about.columns], score.tolist(), fresh, strict=True)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learnt from the rows where ``learn`` is true.

    Returns one row per document: ``<id_col>, n_tokens, n_known`` (tokens that the training texts have), ``train_tokens, base_score`` (by word
    counts alone, half a count added to each) and ``score`` (by the model).  Tokens are the words between ASCII white space, A to Z
    lower-cased, and one end per text; a NULL or empty text has the end alone.  Words are told apart by 63-bit hashes.  All words that no
    training text has share one probability.  Repeated rows are learnt from and scored each time.  Without training texts every score is 0.
    """
    spark, root = docs.sparkSession, new_run_root(docs.sparkSession, "language_model")
    texts = docs.where(learn).select(F.col(text_col).alias("text"))
    words = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = persist_and_reload(spark, words, f"{root}/words")
    spread = words.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    counts, many = spread["n"].to_numpy(), spread["words"].to_numpy()
    total, distinct = int(counts @ many), int(many.sum())
    listed, frequent = (counts[np.cumsum(many) <= most].min(initial=total + 1) for most in (LISTED, CONTEXTS))

    table = words.where(F.col("n") >= int(listed)).toArrow()
    ids = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    own = table["n"].to_numpy()[order]
    vocabulary = Vocabulary(ids[order], own, np.flatnonzero(own >= frequent).astype(np.uint64))

    rare = np.flatnonzero(counts < listed)[::-1]
    rare_counts, rare_words = np.append(counts[rare], 0), int(many[rare].sum())
    rare_chances = sample_rare(counts[rare], many[rare])
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(min(128, size // 1_000_000 + 1), size // GROUP_BYTES)
    pairs = _send_pairs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")), vocabulary, scale, groups)

    even = np.append(np.ones(len(own)), rare_words + 1) / (distinct + 1)
    shared = Shared(even, 0.5, vocabulary.frequent, own[own >= frequent], np.zeros(len(vocabulary.frequent)))
    for sweeps in (0, SWEEPS):
        sent, shared.tables, shared.discount = _seat_all(pairs, shared, sweeps)
        parent = sample_parent(sent, even)
        others = parent[-1]
        # One word that is not listed stands for all of them where its context knows it.
        shared.base = np.append(parent[:-1], others * (1 - rare_chances[-1]) / max(rare_words, 1))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_known long, base_score double, open_words array<long>, score double, fresh_words array<long>"
    scored = spark.createDataFrame(_score_pairs(pairs, shared).groupByKey(groups).flatMap(_add_up), schema, verifySchema=False)
    scored = persist_and_reload(spark, scored.withColumn("row", F.monotonically_increasing_id()), f"{root}/scored")

    few = [(int(n), float(np.log10(n + 0.5) - scale), float(np.log10(others * s))) for n, s in zip(rare_counts, rare_chances, strict=True)]
    values = F.broadcast(spark.createDataFrame(few, "n long, more_base double, more_score double"))
    opened = scored.select("row", F.explode("open_words").alias("word"), F.lit(1).alias("times"), F.lit(0).alias("fresh"))
    fresh = scored.select("row", F.explode("fresh_words").alias("word"), F.lit(0).alias("times"), F.lit(1).alias("fresh"))
    asked = opened.unionByName(fresh).groupBy("row", "word").agg(F.sum("times").alias("times"), F.sum("fresh").alias("fresh"))
    found = asked.join(words.where(F.col("n") < int(listed)), "word", "left").fillna(0, ["n"]).join(values, "n")
    more = found.groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                                    F.sum(F.col("more_base") * F.col("times")).alias("more_base"), F.sum(F.col("more_score") * F.col("fresh")).alias("more_score"))
    return scored.join(more, "row", "left").fillna(0, ["more_known", "more_base", "more_score"]).select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("more_base")).alias("base_score"), (F.col("score") + F.col("more_score")).alias("score"))

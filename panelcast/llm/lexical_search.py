"""Ranked lexical search: every query against all documents, term at a time with limited accumulators.

A query's terms are taken rarest first.  Each adds its share of the score to the documents that hold it.  Once the most
that the remaining terms can add lies below the score of the k-th best document so far, no further document gets an
accumulator; those that have one are still updated by every term, so their scores are exact.  Documents are searched in
blocks, many queries side by side, and a block starts from the k-th scores of the blocks before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import ALPHANUMERIC, hash_words

#: Query text that is searched for in one pass over the documents; more queries take further passes.
PASS_BYTES = 1 << 20
#: Accumulators (queries x documents) that a task keeps at a time.
ACCUMULATORS = 1 << 21


def _distinct_terms(words: np.ndarray, first: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, places in ``vocabulary`` and numbers of occurrences of the vocabulary's terms, one entry per document and term."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == words)
    docs = np.searchsorted(first, known, "right") - 1
    pairs, counts = np.unique(docs * len(vocabulary) + at[known], return_counts=True)
    return *np.divmod(pairs, len(vocabulary)), counts


class Queries:
    """Term lists of all queries of a pass, rarest term first, with the weight of each term."""

    def __init__(self, terms: list[np.ndarray], vocabulary: np.ndarray, found: np.ndarray, n_docs: int, n_terms: int, k: int) -> None:
        """``found``: the number of documents that hold each term of ``vocabulary``."""
        self.vocabulary, self.n_docs, self.n_terms, self.k = vocabulary, n_docs, n_terms, k
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in found], np.int64)
        self.order = np.full((len(terms), max(map(len, terms), default=0)), len(vocabulary))
        for n, own in enumerate(terms):
            own = own[found[own] > 0]
            self.order[n, : len(own)] = own[np.lexsort([own, found[own]])]

    def search(self, words: np.ndarray, first: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, documents and scores of a block that may be among the ``k`` best; ``least``: the k-th scores known so far."""
        docs, terms, counts = _distinct_terms(words, first, self.vocabulary)
        size = 50 + 50 * np.diff(first) * self.n_docs // self.n_terms
        share = self.weight[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * size[docs]))
        order = np.argsort(terms, kind="stable")
        docs, terms, share = docs[order], terms[order], share[order]
        begin = np.searchsorted(terms, np.arange(len(self.vocabulary) + 2))
        most = np.zeros(len(self.vocabulary) + 1, np.int64)
        np.maximum.at(most, terms, share)
        left = np.cumsum(most[self.order][:, ::-1], axis=1)[:, ::-1]
        width = len(first) - 1
        scores = np.zeros(len(self.order) * width, np.int64)
        least = least.copy()
        for turn in range(self.order.shape[1]):
            if width > self.k and turn & (turn - 1) == 0:
                table = scores.reshape(-1, width)
                least = np.maximum(least, np.partition(table, width - self.k, axis=1)[:, width - self.k])
            term = self.order[:, turn]
            n = begin[term + 1] - begin[term]
            query = np.repeat(np.arange(len(term)), n)
            entry = np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[term], n)
            at = query * width + docs[entry]
            kept = (left[query, turn] >= least[query]) | (scores[at] > 0)
            scores[at[kept]] += share[entry[kept]]
        at = np.flatnonzero(scores)
        at = at[scores[at] >= least[at // width]]
        return at // width, at % width, scores[at]


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each query's ``k`` highest scores, equal ones by document id."""
    order = np.lexsort([doc, -score, query])
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            block = batch.slice(begin, rows)
            yield block, *hash_words(block.column(1), ALPHANUMERIC)


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and the number of documents that hold each term of the vocabulary."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sent.value) + 2, np.int64)
        for _, words, first in _blocks(batches, 4096):
            totals[-2:] += np.count_nonzero(np.diff(first)), len(words)
            totals[:-2] += np.bincount(_distinct_terms(words, first, sent.value)[1], minlength=len(sent.value))
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "n"])

    found = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    totals[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_pass(docs: DataFrame, texts: dict, k: int) -> DataFrame:
    """The ``k`` best documents for a bounded number of queries: ``query`` (its place in ``texts``), ``doc``, ``score``."""
    words, first = hash_words(pa.array([" ".join(t) for t in texts.values()], pa.string()), ALPHANUMERIC)
    vocabulary, at = np.unique(words, return_inverse=True)
    terms = [np.unique(at[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    n_docs, n_terms, found = _statistics(docs, vocabulary) if len(vocabulary) else (0, 0, np.empty(0, np.int64))
    if not n_terms or not found.any():
        return docs.sparkSession.createDataFrame([], "query long, doc long, score long")
    sent = docs.sparkSession.sparkContext.broadcast(Queries(terms, vocabulary, found, n_docs, n_terms, k))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = sent.value
        best = [np.empty(0, np.int64)] * 3
        least = np.zeros(len(queries.order), np.int64)
        for block, words, first in _blocks(batches, max(64, min(4096, ACCUMULATORS // len(queries.order)))):
            query, doc, score = queries.search(words, first, least)
            doc = block.column(0).to_numpy(zero_copy_only=False)[doc]
            best = [np.concatenate(pair) for pair in zip(best, (query, doc, score), strict=True)]
            kept = _best(*best, k)
            best = [column[kept] for column in best]
            n = np.bincount(best[0], minlength=len(least))
            full = n >= k
            least[full] = best[2][np.cumsum(n)[full] - 1]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["query", "doc", "score"])

    return docs.where(F.col("id").isNotNull()).mapInArrow(search, "query long, doc long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every query: ``<query_col>, rank`` (from 1), ``<id_col>, score`` (above 0).

    Terms are runs of ASCII letters, digits and non-ASCII characters, ASCII letters lower-cased.  They are compared by 64-bit hashes, so two
    different terms are mixed up with a chance of about 1 in 10**19.  With N documents that have a term and L terms in all, a term held by df
    of them weighs ``w = floor(1000 ln((2N+2) / (2df+1)))``; a document of n terms with tf occurrences adds
    ``w * (10**9 tf div (1000 tf + 20 m))`` where ``m = 50 + 50 n N div L``.  A query's term counts once.

    Equal scores rank by ascending id.  NULL and empty texts have no terms.  Query rows that share an id, or have none, form one query.
    Documents without an id (a whole number) count in N and L but cannot be named in a result.  Repeated rows are documents of their own.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("query_id"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text"))
    passes = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES))
    out = None
    for turn in range(passes):
        texts: dict = {}
        for r in asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == turn).collect():
            texts.setdefault(r["query_id"], []).append(r["text"])
        names = docs.sparkSession.createDataFrame(list(enumerate(texts)), f"query long, query_id {asked.schema['query_id'].dataType.simpleString()}")
        found = _search_pass(docs, texts, k).join(F.broadcast(names), "query").drop("query")
        out = found if out is None else out.unionByName(found)
    best_first = [F.desc("score"), "doc"]
    # Every task names up to k documents per query, so a query's rows are thinned in slices before one task ranks them.
    slices = Window.partitionBy("query_id", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*best_first)
    out = out.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= k)
    out = out.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first))).where(F.col("rank") <= k)
    return out.select(F.col("query_id").alias(query_col), "rank", F.col("doc").alias(id_col), "score")

"""Near-duplicate detection with b-bit MinHash signatures and exact confirmation.

A text's set holds its distinct word shingles.  Texts with identical sets are
collapsed first.  Each distinct set gets 128 minima; groups of them name its
buckets, the smaller the lower the threshold is, and of every minimum only two low bits are kept, packed into four
longs.  The packed signatures estimate a candidate pair's similarity by counting
bits, corrected for chance agreement, and discard pairs that are far from the
threshold.  Every remaining pair is confirmed on the full sets.

Large buckets are never expanded into all pairs.  Each member is first compared
with the bucket's smallest member and with its hub, the member that meets the
most others over all its buckets; among many edits of one text that is the text
they come from.  Only buckets whose members are then still in different
components are compared across those components, after a longer signature has
sorted out most pairs.  In small buckets every such pair is looked at.  Members
of large ones, such as texts that share a licence header, are compared only where
they share one of their rarest shingles, which every pair at the threshold does.

A pair at the threshold misses every bucket with probability 1e-5 at most, and the
bit estimate discards it with probability below 1e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import connected_components
from panelcast.llm.words import BLANK_SEPARATED, hash_words, in_slices, mix
from panelcast.sources.storage import new_run_root, persist_and_reload

SHINGLE_WORDS = 5
MINIMA = 128
#: The most that a pair at the threshold may be likely to share no bucket.
MISS_RATE = 1e-5
#: Minima of the longer signature that only documents in mixed buckets get.
FINE_MINIMA = 1024
#: Members of a mixed bucket up to which all its pairs are looked at.
SMALL_BUCKET = 64
#: Counters that tell common shingles from rare ones.
COUNTERS = 1 << 19

_rng = np.random.default_rng(20240531)
_MULTIPLIERS = _rng.integers(0, 2**63, FINE_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_MULTIPLIERS = _rng.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_MULTIPLIERS = _rng.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles; fewer words than a shingle count as one, none as none."""
    words, first = hash_words(texts, BLANK_SEPARATED)
    whole = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(whole, np.uint64)
    for place, multiplier in enumerate(_PLACE_MULTIPLIERS):
        shingles += words[place : place + whole] * multiplier
    shingles = mix(shingles)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
        else:
            few = words[start:end]
            yield mix(np.atleast_1d((few * _PLACE_MULTIPLIERS[: len(few)]).sum() + np.uint64(len(few)))) if len(few) else few


def _minima(shingles: np.ndarray, count: int) -> np.ndarray:
    least, step = np.full(count, 2**64 - 1, np.uint64), (1 << 17) // count
    for start in range(0, len(shingles), step):
        np.minimum(least, (shingles[start : start + step, None] * _MULTIPLIERS[:count]).min(axis=0), out=least)
    return least >> np.uint64(32)


def _packed(minima: np.ndarray) -> np.ndarray:
    """The two low bits of each minimum, 32 to a long."""
    return ((minima & np.uint64(3)).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def band_minima(percent: int) -> int:
    """The most minima that may name a bucket for pairs of ``percent`` percent to be found, but for ``MISS_RATE``."""
    if 0 < percent <= 100:
        for size in range(MINIMA, 0, -1):
            if (1 - (percent / 100) ** size) ** (MINIMA // size) <= MISS_RATE:
                return size
    raise ValueError(f"near-duplicates can be found from 9 to 100 percent, not {percent}")


def _sign(batches: Iterator[pa.RecordBatch], band_size: int) -> Iterator[pa.RecordBatch]:
    used = MINIMA - MINIMA % band_size
    multipliers = _BAND_MULTIPLIERS[:used].reshape(-1, band_size)
    for batch in batches:
        for begin in range(0, batch.num_rows, 1024):
            part = batch.slice(begin, 1024)
            sizes, keys, packed, bands = [], [], [], []
            for shingles in shingle_sets(part.column(1)):
                sizes.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                least = _minima(shingles, MINIMA)
                packed.append(_packed(least))
                band = (least[:used].reshape(-1, band_size) * multipliers).sum(axis=1, dtype=np.uint64)
                bands.append(mix(band + np.arange(len(band), dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(packed, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "packed", "bands"],
            )


def _sign_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        packed = [_packed(_minima(shingles, FINE_MINIMA)) for shingles in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.list_(pa.int64()))], names=["id", "fine"])


def _count_shingles(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Per counter, the texts with one of its shingles, counted per shingle, and the least and greatest of their components' hashes."""
    texts, least, greatest = np.zeros(counters, np.int64), np.full(counters, 2**63 - 1), np.full(counters, -(2**63))
    for batch in in_slices(batches, 256):
        for shingles, component in zip(shingle_sets(batch.column(0)), batch.column(1).to_numpy(), strict=True):
            at, n = np.unique(shingles % np.uint64(counters), return_counts=True)
            texts[at] += n
            least[at], greatest[at] = np.minimum(least[at], component), np.maximum(greatest[at], component)
    used = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, texts[used], least[used], greatest[used])], ["counter", "texts", "c", "d"])


def _sharing_rare_shingles(members: DataFrame, texts: DataFrame, percent: int, root: str) -> DataFrame:
    """Pairs ``a, b`` of ``members`` (``id, component, n, packed``) in different components that share one of their rarest shingles.

    ``n`` is the size of a member's set.  Sort each set by rarity, after the shingles that only one component has.  Two sets of
    n <= m shingles at the threshold p have at least p(n + m) / (1 + p) in common, so the first n - 2pn / (1 + p) + 1 shingles of
    the smaller and the first m - pm + 1 of the larger one meet, and from the first that they share on both are long enough for
    the rest.  What all texts of a family share comes last in that order, and its pairs below the threshold don't meet.

    Any order will do that is the same for all sets.  So shingles are counted together where they share one of ``COUNTERS``, a table
    that every task can hold; a counter that one component has alone holds only shingles that this component has alone.
    """
    spark, counters = members.sparkSession, COUNTERS
    crowd = persist_and_reload(spark, texts.join(members, "id").select("id", "component", "n", "packed", "text"), f"{root}/crowd")
    counted = crowd.select("text", F.xxhash64("component").alias("component")).mapInArrow(lambda batches: _count_shingles(batches, counters), "counter long, texts long, c long, d long")
    counted = counted.groupBy("counter").agg(F.sum("texts").alias("texts"), F.min("c").alias("c"), F.max("d").alias("d")).where("c < d").select("counter", "texts").toArrow()
    common = np.zeros(counters, np.int64)
    common[counted["counter"].to_numpy()] = counted["texts"].to_numpy()
    sent = spark.sparkContext.broadcast(common)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 256):
            rows, picked, places = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for row, shingles in enumerate(shingle_sets(batch.column(4))):
                held = sent.value[shingles % np.uint64(counters)]
                # Of the shingles that only one component has, no pair across components needs more than their number.
                place = np.arange(np.sum(held == 0), len(shingles) * (100 - percent) // 100 + 1)
                picked.append(shingles[np.lexsort((shingles, held))[place]])
                places.append(place)
                rows.append(np.full(len(place), row))
            members = batch.select([0, 1, 2, 3]).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*members.columns, pa.array(np.concatenate(picked).view(np.int64)), pa.array(np.concatenate(places))],
                                             ["id", "component", "n", "packed", "shingle", "place"])

    schema = T.StructType([*crowd.drop("text").schema, T.StructField("shingle", T.LongType()), T.StructField("place", T.LongType())])
    rare = persist_and_reload(spark, crowd.mapInArrow(pick, schema), f"{root}/rare_shingles")
    one, other = rare.where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / (100 + percent))).alias("one"), rare.alias("other")
    n, m = F.col("one.n"), F.col("other.n")
    enough = (100 + percent) * F.least(n - F.col("one.place"), m - F.col("other.place")) >= percent * (n + m)
    fits = (n <= m) & (100 * n >= percent * m) & enough & _likely(F.col("one.packed"), F.col("other.packed"), MINIMA, percent / 100)
    pairs = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.component") != F.col("other.component")) & fits)
    return pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()


def _likely(a: Column, b: Column, minima: int, threshold: float) -> Column:
    """Whether two packed signatures leave room for a similarity of ``threshold``.

    Two unrelated minima agree in their two low bits one time in four, so of all minima ``1/4 + 3/4 * similarity``
    agree on average.  Pairs may fall short of that by five standard errors.
    """
    share = 0.25 + 0.75 * threshold
    least = minima * share - 5 * (minima * share * (1 - share)) ** 0.5
    ones = F.lit(0x5555555555555555)
    apart = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    differing = F.aggregate(apart, F.lit(0), lambda n, x: n + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(ones)))
    return F.lit(minima) - differing >= least


def _confirm(percent: int) -> object:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                linked = []
                for one, other in zip(shingle_sets(part.column(2)), shingle_sets(part.column(3)), strict=True):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(100 * common >= percent * (len(one) + len(other) - common))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per input row: ``id, n_shingles, component_id, kept``.

    Two documents are linked when their shingle sets share at least ``percent`` percent of their union;
    ``percent`` must be from 9 to 100.
    ``component_id`` is the smallest id reachable over links, the row's own included, and ``kept`` marks the row that
    has it.  Texts without words (NULL, empty, blank) are linked with nothing.  Rows that share an id count as one
    document.  A row without an id is linked with nothing, has no ``component_id`` and is kept.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    band_size = band_minima(percent)
    spark = docs.sparkSession
    root = new_run_root(spark, "near_duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string("n_shingles long, set_key binary, packed array<long>, bands array<long>")])
    signed = persist_and_reload(spark, docs.mapInArrow(lambda batches: _sign(batches, band_size), schema), f"{root}/signed")

    with_words = signed.where("set_key is not null and id is not null")
    sets = with_words.groupBy("set_key").agg(F.min(F.struct("id", "packed", "bands", "n_shingles")).alias("s")).select("set_key", "s.*")
    sets = persist_and_reload(spark, sets, f"{root}/sets")
    rows = sets.select("id", F.explode("bands").alias("bucket"))
    buckets = rows.groupBy("bucket").agg(F.min("id").alias("low"), F.count("*").alias("size")).where("size > 1")
    members = persist_and_reload(spark, rows.join(buckets, "bucket"), f"{root}/members")
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    hubs = members.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", "id")).alias("hub"))
    texts = docs.join(members.select("id").distinct(), "id", "left_semi")
    texts = persist_and_reload(spark, texts, f"{root}/texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        linked = pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent), pairs.select("a", "b").schema)
        return persist_and_reload(spark, linked, f"{root}/{name}")

    packed = sets.select("id", "packed")
    ends = F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("id").alias("b")), F.struct(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))))
    pairs = members.join(hubs, "bucket").select(ends.alias("p")).select("p.a", "p.b").where("a < b").distinct()
    pairs = pairs.join(packed.toDF("a", "packed_a"), "a").join(packed.toDF("b", "packed_b"), "b")
    pairs = pairs.where(_likely(F.col("packed_a"), F.col("packed_b"), MINIMA, percent / 100)).select("a", "b")
    links = confirmed(pairs, "links")
    found = connected_components(links, f"{root}/components")

    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("c"), F.max("component").alias("d"), F.count("*").alias("size")).where("c < d")
    mixed = persist_and_reload(spark, mixed.select("bucket", (F.col("size") > SMALL_BUCKET).alias("large")), f"{root}/mixed_buckets")
    rest = persist_and_reload(spark, placed.join(mixed, "bucket"), f"{root}/mixed")
    fine = texts.join(rest.select("id").distinct(), "id", "left_semi").mapInArrow(_sign_finely, T.StructType([texts.schema["id"], T.StructField("fine", T.ArrayType(T.LongType()))]))
    signatures = persist_and_reload(spark, sets.select("id", "packed", "bands").join(fine, "id"), f"{root}/signatures")

    def likely(one: str, other: str) -> Column:
        both = [_likely(F.col(f"{one}.{c}"), F.col(f"{other}.{c}"), n, percent / 100) for c, n in (("packed", MINIMA), ("fine", FINE_MINIMA))]
        return both[0] & both[1]

    small = persist_and_reload(spark, rest.where("not large").join(signatures, "id"), f"{root}/rest")
    one, other = small.alias("one"), small.alias("other")
    apart = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.component") < F.col("other.component"))
    # A pair may share many buckets; only the smallest of them reports it.
    first = F.array_min(F.array_intersect("one.bands", "other.bands")) == F.col("one.bucket")
    across = one.join(other, apart & likely("one", "other") & first)
    across = across.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))
    crowd = rest.where("large").select("id", "component").distinct().join(sets.select("id", F.col("n_shingles").alias("n"), "packed"), "id")
    met = _sharing_rare_shingles(crowd, texts, percent, root).join(signatures.select(F.col("id").alias("a"), F.struct("packed", "fine").alias("one")), "a")
    met = met.join(signatures.select(F.col("id").alias("b"), F.struct("packed", "fine").alias("other")), "b").where(likely("one", "other"))
    across = across.unionByName(met.select("a", "b")).distinct()
    more = confirmed(across, "more_links")
    if not more.isEmpty():
        found = connected_components(found.toDF("a", "b").unionByName(more), f"{root}/all_components")

    by_set = sets.select("set_key", F.col("id").alias("node")).join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    out = signed.select("id", "n_shingles", "set_key").join(by_set, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

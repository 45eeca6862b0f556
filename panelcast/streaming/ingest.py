"""Structured Streaming ingest of bar deliveries and news hits.

Both streams read landed Parquet files as they arrive and hand each
micro-batch to ``foreachBatch``.  A batch of bars is merged into the stored
price table, which rewrites the years it touches and records the batch; when a
stopped query restarts from its checkpoint and replays a batch, the replay
changes nothing.  Late deliveries, weeks after their bar, still win by
``fetched_at``; nothing is dropped for lateness, so no watermark is set.

A batch of articles is written to its own folder of a log, in overwrite mode,
so a replay replaces that folder and no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources import articles as ar
from panelcast.sources.prices import PRICE_COLUMNS, latest_bars, merge_latest, parse_bars, quarantined_bars
from panelcast.sources.schemas import PRICES, RAW_ARTICLES, RAW_BARS
from panelcast.sources.stored_table import StoredTable

DELIVERY_COLUMNS = [*PRICE_COLUMNS, "fetched_at"]


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_price_stream(spark: SparkSession, source: str, log_root: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream landed bars into the price table under ``log_root``; bad ``bar_ts`` rows go to a quarantine beside it."""
    reader = spark.readStream.schema(RAW_BARS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        bars = latest_bars(parse_bars(batch)).select(*DELIVERY_COLUMNS, F.year("date").alias("year"))
        _stored_prices(batch.sparkSession, log_root).merge(bars, merge_latest, f"batch {batch_id}")
        quarantined_bars(batch).write.mode("overwrite").parquet(_batch_path(log_root + "/quarantine", batch_id))

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stored_prices(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root + "/prices")


def price_table(spark: SparkSession, root: str) -> DataFrame:
    """The price table as the batches so far left it: per key the delivery with the latest ``fetched_at``."""
    stored = _stored_prices(spark, root).read()
    return spark.createDataFrame([], PRICES) if stored is None else stored.select(*PRICE_COLUMNS)


ARTICLE_LOG_COLUMNS = [*ar.ARTICLE_COLUMNS, "fetched_at"]


def start_article_stream(spark: SparkSession, source: str, log_root: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream landed news hits into the article log; unparseable ``seen_at`` rows go to its quarantine."""
    reader = spark.readStream.schema(RAW_ARTICLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        ar.ingest_articles(batch, keep_fetched_at=True).write.mode("overwrite").parquet(
            _batch_path(log_root + "/log", batch_id))
        ar.quarantined_articles(batch).write.mode("overwrite").parquet(_batch_path(log_root + "/quarantine", batch_id))

    writer = stream.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def article_table(spark: SparkSession, log_root: str, dedupe: bool = False) -> DataFrame:
    """Every landed article (duplicates kept), or one per (ticker, url) when ``dedupe`` is set."""
    log = spark.read.parquet(log_root + "/log").select(*ARTICLE_LOG_COLUMNS)
    return ar.dedupe_articles(log) if dedupe else log


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to drain its input; raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()

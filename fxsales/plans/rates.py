"""Rate ingestion jobs and rate reports over the ``rate_payloads`` table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.operators import rate_history as rh
from fxsales.operators import rate_payloads as rp
from fxsales.operators.ranking import global_row_number
from fxsales.sources import storage, tables
from fxsales.sources.bucketed import BUCKETS, BucketedTable


# ---------------------------------------------------------------- writing

def overwrite_rate_dataset(rows: DataFrame, path: str, allow_empty: bool = True) -> None:
    """Make ``rows`` all that the Parquet dataset at ``path`` holds, validating them first.

    The rows are computed in full and stored aside before the dataset is touched; a
    row without a currency or a numeric rate stops the job there, and the dataset
    keeps its old content. An empty result replaces the dataset too (as a snapshot
    without rates does), unless ``allow_empty`` is False.
    """
    with storage.temporary_folder(rows.sparkSession, "rates-staged") as work:
        staged = storage.materialize(rows, work, "rates")
        bad = staged.where(F.col("currency").isNull() | F.col("rate").isNull() | F.isnan("rate"))
        if not bad.isEmpty():
            raise ValueError("rate rows failed validation; the stored dataset was left unchanged")
        if not allow_empty and staged.isEmpty():
            raise ValueError("no rate rows to store; the stored dataset was left unchanged")
        storage.replace_dataset(staged, path)


@dataclass
class IngestResult:
    accepted: int
    rejected: int


def ingest_rates(payloads: DataFrame, rates_path: str, quarantine_path: str, currencies: list[str] | None = None,
                 missing_timestamp: str | None = "None", allow_empty: bool = True) -> IngestResult:
    """Validate every response, quarantine the rejected ones, overwrite the rate dataset.

    All responses are decoded and classified once and the result is stored aside,
    so the overwrite starts only after the whole input has been validated.
    ``currencies`` keeps only those currencies (all are stored by default);
    ``missing_timestamp`` and ``allow_empty`` are passed on to the row building
    and the overwrite. Both paths then hold what this run wrote and nothing else.
    """
    with storage.temporary_folder(payloads.sparkSession, "rates-ingest") as work:
        classified = storage.materialize(rp.classify_payloads(payloads), work, "classified")
        rows = rp.accepted_rate_rows(classified, missing_timestamp=missing_timestamp)
        if currencies is not None:
            rows = rp.watchlist_rows(rows, currencies)
        overwrite_rate_dataset(rows, rates_path, allow_empty)
        rp.rejected_payloads(classified).write.mode("overwrite").parquet(quarantine_path)
        counts = classified.agg(F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason").isNotNull())).first()
    return IngestResult(*counts)


def merge_into_history(spark: SparkSession, history_root: str, batch_rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Upsert accepted rate rows (with received_at) into the stored history; returns the history.

    The snapshots of thirty days share a bucket, so a batch of recent responses changes few.
    """
    history = BucketedTable(spark, history_root, F.floor(F.unix_seconds("snapshot_ts") / (30 * 86400)), buckets)
    candidates = rh.history_candidates(batch_rows)
    with storage.temporary_folder(spark, "rates-history") as work:
        history.merge(storage.materialize(candidates, work, "batch"), rh.merge_history)
    stored = history.read()
    return (candidates.limit(0) if stored is None else stored).select(*rh.HISTORY_COLUMNS)


# ---------------------------------------------------------------- shared inputs

def _classified(spark: SparkSession, folder: str, stored: bool = False) -> DataFrame:
    """Decoded and classified payloads.

    With ``stored``, they are computed once and kept in this run's shared
    folder: reports that use the payloads in several branches would otherwise
    run the body decoder once per branch.
    """
    classified = rp.classify_payloads(tables.rate_payloads(spark, folder)).drop("rates_json")
    if not stored:
        return classified
    return storage.materialize(classified, storage.new_run_folder(spark, "rates-classified"), "classified")


def _accepted_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rp.accepted_rate_rows(_classified(spark, folder))


def _history(spark: SparkSession, folder: str, stored: bool = False) -> DataFrame:
    rows = rp.accepted_rate_rows(_classified(spark, folder, stored), keep=["received_at"])
    return rh.latest_per_key(rh.history_candidates(rows))


def _usd(spark: SparkSession, folder: str, stored: bool = False) -> DataFrame:
    return rh.usd_history(_history(spark, folder, stored))


# ---------------------------------------------------------------- jobs

def rates_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all responses and return the stored rate dataset, read back."""
    run = storage.new_run_folder(spark, "rates-ingest")
    ingest_rates(tables.rate_payloads(spark, folder), f"{run}/rates", f"{run}/rejected")
    return spark.read.parquet(f"{run}/rates").select(*rp.RATE_ROW_COLUMNS)


def rates_parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accepted rows twice to one path (older, then newer payloads); read back the second."""
    run = storage.new_run_folder(spark, "rates-overwrite")
    rows = rp.accepted_rate_rows(_classified(spark, folder), keep=["received_at"])
    cutoff = int(datetime(2023, 7, 2, tzinfo=timezone.utc).timestamp()) * 1_000_000
    older = rows.where(F.unix_micros("received_at") < cutoff).select(*rp.STORED_RATE_COLUMNS)
    newer = rows.where(F.unix_micros("received_at") >= cutoff).select(*rp.STORED_RATE_COLUMNS)
    target = f"{run}/exchange_rates"
    overwrite_rate_dataset(older, target)
    overwrite_rate_dataset(newer, target)
    return spark.read.parquet(target)


def rates_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the accepted rows into a stored history and return the history."""
    run = storage.new_run_folder(spark, "rates-history")
    rows = rp.accepted_rate_rows(_classified(spark, folder), keep=["received_at"])
    return merge_into_history(spark, f"{run}/history", rows)


BATCH_SIZE = 100


def land_in_batches(payloads: DataFrame, path: str, size: int = BATCH_SIZE) -> None:
    """Write each response once, in batches of ``size`` in order of arrival, each batch as one file below ``path``.

    Only ids and times are sorted, over all tasks by range; the bodies move once, to
    the task that writes their batch (folder ``batch_no=<n>``, counted from 1).
    """
    unique = payloads.dropDuplicates(["payload_id"])
    arrivals = payloads.select("payload_id", "received_at").distinct()
    numbered = global_row_number(arrivals, [F.col("received_at"), F.col("payload_id")], "nth")
    batch_no = (F.floor((F.col("nth") - 1) / size) + 1).cast("long")
    (unique.join(numbered.select("payload_id", batch_no.alias("batch_no")), "payload_id")
     .repartition("batch_no").write.partitionBy("batch_no").parquet(path))


def rates_batch_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land all responses in batches and report each batch as read from its file."""
    path = f"{storage.new_run_folder(spark, 'rates-batches')}/batches"
    land_in_batches(tables.rate_payloads(spark, folder), path)
    ends = F.struct("received_at", "payload_id")
    return spark.read.parquet(path).groupBy(F.col("batch_no").cast("long").alias("batch_no")).agg(
        F.count("*").alias("n_payloads"), F.min(ends).alias("first"), F.max(ends).alias("last")).select(
        "batch_no", "n_payloads", F.col("first.payload_id").alias("first_payload_id"), F.col("first.received_at").alias("first_received_at"),
        F.col("last.payload_id").alias("last_payload_id"), F.col("last.received_at").alias("last_received_at"))


# ---------------------------------------------------------------- operator views

def rates_json_parse(spark: SparkSession, folder: str) -> DataFrame:
    return rp.parsed_members(tables.rate_payloads(spark, folder))


def rates_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return rp.with_defaults(tables.rate_payloads(spark, folder))


def rates_explode(spark: SparkSession, folder: str) -> DataFrame:
    return rp.exploded_entries(tables.rate_payloads(spark, folder)).drop("rate_kind")


def rates_typed(spark: SparkSession, folder: str) -> DataFrame:
    return rp.typed_entries(rp.exploded_entries(tables.rate_payloads(spark, folder)))


def rates_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected responses with their reasons to a quarantine table and read it."""
    run = storage.new_run_folder(spark, "rates-quarantine")
    return storage.materialize(rp.rejected_payloads(_classified(spark, folder)), run, "quarantine")


def rates_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return rp.watchlist_rows(_accepted_rows(spark, folder))


def rates_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return rp.latest_accepted_snapshot(_classified(spark, folder, stored=True))


def rates_snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return rp.snapshot_versions(_classified(spark, folder))


def rates_currency_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rp.currency_coverage(_accepted_rows(spark, folder))


# ---------------------------------------------------------------- USD history reports

def rates_latest_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    return rh.latest_per_currency(_usd(spark, folder))


def rates_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    return rh.daily_close(_usd(spark, folder))


def rates_daily_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return rh.daily_ohlc(_usd(spark, folder))


def rates_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return rh.day_change(rh.daily_close(_usd(spark, folder)))


def rates_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return rh.rolling_volatility(rh.day_change(rh.daily_close(_usd(spark, folder))))


def rates_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return rh.return_correlations(rh.day_change(rh.daily_close(_usd(spark, folder))))


def rates_history_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every payment to USD at the rate in force when it was made."""
    return rh.convert_payments(tables.read_table(spark, folder, tables.PAYMENTS), _usd(spark, folder))


def rates_cross(spark: SparkSession, folder: str) -> DataFrame:
    return rh.cross_rates(_usd(spark, folder, stored=True))


def rates_rebase(spark: SparkSession, folder: str, base: str = "EUR") -> DataFrame:
    return rh.rebase(_usd(spark, folder, stored=True), base)


def rates_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return rh.missing_days(_usd(spark, folder, stored=True))


def rates_stream_hourly_mean_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly USD statistics of the rate stream, computed as one batch over the whole table."""
    from fxsales.streaming.rates import hourly_stats
    return hourly_stats(tables.rate_payloads(spark, folder)).select(
        "currency", "window_start", "n", "mean_rate", "min_rate", "max_rate")


def rates_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return rh.outliers(_usd(spark, folder))

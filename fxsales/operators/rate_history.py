"""Rate history keyed by (base_currency, currency, snapshot_ts) and its analytics.

The history keeps, for each key, the rate of the payload received last (ties
to the greatest payload_id). Because that choice is a maximum, merging batches
in any split or order, or merging a batch twice, gives the same history.

Analytics work on the USD history (rows with base ``USD``). Every per-currency
window below runs over *daily* or *per-snapshot* rows of one currency, whose
number is bounded by the length of the time span, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import (WATCHLIST, epoch_seconds_to_timestamp, integer_text_to_long,
                                       utc_day)

HISTORY_COLUMNS = ["base_currency", "currency", "snapshot_ts", "rate", "payload_id", "received_at"]
KEY = ["base_currency", "currency", "snapshot_ts"]
WEEK_SECONDS = 7 * 86400


def history_candidates(rate_rows: DataFrame) -> DataFrame:
    """Accepted rate rows (with payload_id and received_at) that can enter the history."""
    seconds = integer_text_to_long(F.col("timestamp"))
    return (rate_rows.where(F.col("base_currency").isNotNull() & seconds.isNotNull())
            .select("base_currency", "currency", epoch_seconds_to_timestamp(seconds).alias("snapshot_ts"),
                    "rate", "payload_id", "received_at"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per history key, the row of the latest received payload (ties to the greatest id).

    Planned as a top-1 per key, which Spark reduces in each input partition
    before the shuffle, so no task receives all rows of a hot key.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("received_at").desc(), F.col("payload_id").desc())
    return (rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
            .select(*HISTORY_COLUMNS))


def merge_history(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of history candidates into the stored history."""
    rows = batch.select(*HISTORY_COLUMNS)
    if stored is not None:
        rows = stored.select(*HISTORY_COLUMNS).unionByName(rows)
    return latest_per_key(rows)


def usd_history(history: DataFrame) -> DataFrame:
    return history.where(F.col("base_currency") == "USD").select(
        "currency", "snapshot_ts", "rate", "payload_id")


def latest_per_currency(usd: DataFrame) -> DataFrame:
    """Each currency's most recent USD rate."""
    pick = F.max_by(F.struct("snapshot_ts", "rate", "payload_id"), F.col("snapshot_ts"))
    return usd.groupBy("currency").agg(pick.alias("v")).select(
        "currency", "v.snapshot_ts", "v.rate", "v.payload_id")


def with_day(usd: DataFrame) -> DataFrame:
    return usd.withColumn("day", utc_day("snapshot_ts"))


def daily_close(usd: DataFrame) -> DataFrame:
    """Per currency and UTC day: the last snapshot's rate."""
    return with_day(usd).groupBy("currency", "day").agg(
        F.max("snapshot_ts").alias("close_ts"),
        F.max_by("rate", "snapshot_ts").alias("close"),
        F.count("*").alias("n_snapshots"))


def daily_ohlc(usd: DataFrame) -> DataFrame:
    """Per currency and UTC day: open, high, low and close rates."""
    return with_day(usd).groupBy("currency", "day").agg(
        F.min_by("rate", "snapshot_ts").alias("open"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.max_by("rate", "snapshot_ts").alias("close"),
        F.count("*").alias("n_snapshots"))


def day_change(closes: DataFrame) -> DataFrame:
    """Relative change of each close from the currency's previous observed day."""
    w = Window.partitionBy("currency").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_close = F.lag("close").over(w)
    out = closes.select("currency", "day", "close", prev_day.alias("prev_day"), prev_close.alias("prev_close"))
    change = F.when(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0),
                    F.col("close") / F.col("prev_close") - 1)
    return out.select("currency", "day", "close", "prev_day", "prev_close",
                      F.datediff("day", "prev_day").alias("gap_days"), change.alias("change"))


def rolling_volatility(changes: DataFrame, days: int = 30) -> DataFrame:
    """Sample standard deviation of daily log returns over the trailing ``days`` calendar days."""
    r = F.when((F.col("close") > 0) & (F.col("prev_close") > 0), F.log(F.col("close") / F.col("prev_close")))
    returns = changes.select("currency", "day", r.alias("r")).where(F.col("r").isNotNull())
    returns = returns.withColumn("day_n", F.unix_date("day"))
    w = Window.partitionBy("currency").orderBy("day_n").rangeBetween(-(days - 1), 0)
    return returns.select("currency", "day", F.count("r").over(w).alias("n_returns"),
                          F.stddev_samp("r").over(w).alias("vol_30d"))


def return_correlations(changes: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """Correlation of the daily log returns of each two monitored currencies.

    Returns are compared on days where both currencies have one over the same time.
    Each such day holds at most one return per monitored currency, so pairs are
    formed within the day's short list.
    """
    r = F.when((F.col("close") > 0) & (F.col("prev_close") > 0), F.log(F.col("close") / F.col("prev_close")))
    returns = changes.where(F.col("currency").isin(currencies or WATCHLIST)).select("day", "prev_day", "currency", r.alias("r"))
    days = returns.where(F.col("r").isNotNull()).groupBy("day", "prev_day").agg(
        F.collect_list(F.struct("currency", "r")).alias("returns"))
    pairs = (days.select("returns", F.explode("returns").alias("a")).select("a", F.explode("returns").alias("b"))
             .where(F.col("a.currency") < F.col("b.currency")))
    varies = (F.min("a.r") < F.max("a.r")) & (F.min("b.r") < F.max("b.r"))
    return pairs.groupBy(F.col("a.currency").alias("currency_a"), F.col("b.currency").alias("currency_b")).agg(
        F.count("*").alias("n_days"), F.when(varies, F.corr("a.r", "b.r")).alias("correlation"))


def rate_steps(rows: DataFrame) -> DataFrame:
    """Add to each row of a history ``prev_snapshot_ts`` and ``prev_rate``, those of the same currency's previous snapshot."""
    w = Window.partitionBy("currency").orderBy("snapshot_ts")
    return rows.withColumn("prev_snapshot_ts", F.lag("snapshot_ts").over(w)).withColumn("prev_rate", F.lag("rate").over(w))


def jumps(steps: DataFrame, threshold: float) -> DataFrame:
    """The steps whose relative change is above ``threshold`` or below its negative; none after a rate of 0."""
    change = F.when(F.col("prev_rate") != 0, F.col("rate") / F.col("prev_rate") - 1)
    return steps.select("currency", "snapshot_ts", "prev_snapshot_ts", "prev_rate", "rate", change.alias("change")).where(
        F.abs("change") > threshold)


def convert_payments(payments: DataFrame, usd: DataFrame, *others: str) -> DataFrame:
    """Each payment with the USD rate in force at its instant, its amount in USD, and its ``others`` columns.

    The rate is that of the latest snapshot at or before ``paid_at``, however old.
    A currency's snapshots of one day form a short list, which is joined to the
    payments of that day together with the last snapshot before it; so payments are
    never sorted, however many a currency or a day has.
    """
    by_day = with_day(usd).groupBy("currency", "day").agg(
        F.array_sort(F.collect_list(F.struct("snapshot_ts", "rate"))).alias("snapshots"))
    paid = payments.select("payment_id", "currency", "paid_at", "amount", *others, utc_day("paid_at").alias("day"))
    earlier = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = paid.where(F.col("currency").isNotNull()).select("currency", "day").distinct()
    known = days.join(by_day, ["currency", "day"], "full").withColumn(
        "before", F.last(F.element_at("snapshots", -1), ignorenulls=True).over(earlier))
    today = F.filter("snapshots", lambda s: s["snapshot_ts"] <= F.col("paid_at"))
    found = paid.join(known, ["currency", "day"], "left").withColumn(
        "found", F.coalesce(F.try_element_at(today, F.lit(-1)), "before"))
    in_usd = F.when((F.col("rate") != 0) & ~F.isnan("amount"), F.col("amount") / F.col("rate"))
    return found.select("payment_id", "currency", "paid_at", "found.snapshot_ts", "found.rate", "amount", *others).withColumn(
        "amount_usd", in_usd).drop("amount")


def cross_rates(usd: DataFrame,currencies: list[str] | None = None) -> DataFrame:
    """Cross rates between every ordered pair of monitored currencies at each snapshot.

    Each snapshot holds at most one row per monitored currency, so the
    self-join emits at most n*(n-1) rows per snapshot for n monitored currencies.
    """
    watch = usd.where(F.col("currency").isin(currencies or WATCHLIST) & (F.col("rate") > 0))
    a = watch.select("snapshot_ts", F.col("currency").alias("from_currency"), F.col("rate").alias("from_rate"))
    b = watch.select("snapshot_ts", F.col("currency").alias("to_currency"), F.col("rate").alias("to_rate"))
    pairs = a.join(b, "snapshot_ts").where(F.col("from_currency") != F.col("to_currency"))
    return pairs.select("snapshot_ts", "from_currency", "to_currency",
                        (F.col("to_rate") / F.col("from_rate")).alias("cross"))


def rebase(usd: DataFrame, base: str = "EUR") -> DataFrame:
    """Restate each USD snapshot against ``base``; USD itself is added with rate 1 when absent."""
    base_rates = usd.where((F.col("currency") == base) & (F.col("rate") > 0)).select(
        "snapshot_ts", F.col("rate").alias("base_rate"))
    usd_rows = base_rates.select("snapshot_ts", F.lit("USD").alias("currency"), F.lit(1.0).alias("rate"))
    usd_rows = usd_rows.join(usd.where(F.col("currency") == "USD"), ["snapshot_ts", "currency"], "left_anti")
    rows = usd.select("snapshot_ts", "currency", "rate").unionByName(usd_rows)
    joined = rows.join(base_rates, "snapshot_ts")
    rate = F.when(F.col("currency") == base, F.lit(1.0)).otherwise(F.col("rate") / F.col("base_rate"))
    return joined.select("snapshot_ts", F.lit(base).alias("base_currency"), "currency", rate.alias("rate"))


def missing_days(usd: DataFrame) -> DataFrame:
    """Days strictly between a currency's first and last observed day that have no snapshot."""
    days = with_day(usd).select("currency", "day").distinct()
    span = days.groupBy("currency").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    span = span.where(F.datediff("last_day", "first_day") > 1)
    all_days = span.select("currency", F.explode(F.sequence(F.date_add("first_day", 1),
                                                            F.date_sub("last_day", 1))).alias("day"))
    return all_days.join(days, ["currency", "day"], "left_anti")


def with_deviation(usd: DataFrame, half_window_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Add each rate's ``median_rate``, that of its currency within a week either side, and its ``deviation`` from it."""
    w = Window.partitionBy("currency").orderBy(F.unix_seconds("snapshot_ts")).rangeBetween(-half_window_seconds, half_window_seconds)
    rows = usd.withColumn("median_rate", F.percentile(F.col("rate"), F.lit(0.5)).over(w))
    return rows.withColumn("deviation", F.try_divide("rate", "median_rate") - 1)


def is_outlier(threshold: float = 0.05):
    return F.abs("deviation") > threshold


def outliers(usd: DataFrame, threshold: float = 0.05, half_window_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Rates that stray more than ``threshold`` from the currency's median within a week either side."""
    return with_deviation(usd, half_window_seconds).where(is_outlier(threshold)).select(
        "currency", "snapshot_ts", "rate", "median_rate", "deviation")

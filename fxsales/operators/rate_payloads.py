"""From raw rate-service responses to typed rate rows.

A response (``payload_id, received_at, http_status, body``) is *accepted* when
its status is 200 and its body is a JSON object whose ``rates`` member is
absent or an object of numeric values (JSON numbers, or text holding a
decimal number). An accepted response gives one row per currency of its
``rates``; the rest are rejected whole, with the first rule they break.

The defaults are those of the original ingestion job: ``base`` is ``USD`` when
absent (but stays null when written as JSON null), and a missing or null
``timestamp`` is stored as the text ``None``.

A response delivered twice appears as identical rows with the same
``payload_id``; every operator here counts it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxsales.functions.columns import DECIMAL_TEXT, WATCHLIST, epoch_seconds_to_timestamp, integer_text_to_long
from fxsales.functions.json_body import decode_rate_body

RATE_ROW_COLUMNS = ["payload_id", "currency", "rate", "base_currency", "timestamp"]
STORED_RATE_COLUMNS = ["currency", "rate", "base_currency", "timestamp"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id (repeated deliveries are identical copies).

    Applied after decoding, so that the shuffle carries no response bodies.
    """
    return payloads.dropDuplicates(["payload_id"])


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Add the decoded members of each body; see :mod:`fxsales.functions.json_body`."""
    d = decode_rate_body(F.col("body"))
    decoded = payloads.select("payload_id", "received_at", "http_status", d.alias("d"))
    return decoded.select("payload_id", "received_at", "http_status", "d.*")


def _rate_value(kind: Column, text: Column) -> Column:
    """A rate as a double: JSON numbers, and strings holding a decimal number."""
    return (F.when(kind == "number", text.try_cast("double"))
            .when((kind == "string") & text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def _entry_is_numeric(e: Column) -> Column:
    return (e["kind"] == "number") | ((e["kind"] == "string") & e["text"].rlike(DECIMAL_TEXT))


def _entries() -> Column:
    return F.arrays_zip(F.col("rate_keys").alias("key"), F.col("rate_texts").alias("text"),
                        F.col("rate_kinds").alias("kind"))


def base_currency_with_default() -> Column:
    return (F.when(~F.col("has_base"), F.lit("USD"))
            .when(F.col("base_kind") == "null", F.lit(None).cast("string"))
            .otherwise(F.col("base_text")))


def timestamp_with_default(missing: str | None = "None") -> Column:
    """The timestamp text; a missing or null member becomes ``missing`` (the text None by default)."""
    return F.coalesce(F.col("timestamp_text"), F.lit(missing).cast("string"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload with its decoded members and rejection reason.

    ``reason`` is null for accepted payloads, else the first rule broken:
    ``status``, ``malformed``, ``rates_type`` or ``rate_value``.
    """
    decoded = distinct_payloads(decode_payloads(payloads))
    all_numeric = F.coalesce(F.forall(_entries(), _entry_is_numeric), F.lit(True))
    reason = (F.when(F.col("http_status") != 200, F.lit("status"))
              .when(~F.col("parsed"), F.lit("malformed"))
              .when(F.col("rates_kind").isin("null", "other"), F.lit("rates_type"))
              .when(~all_numeric, F.lit("rate_value")))
    return decoded.withColumn("reason", reason)


def parsed_members(payloads: DataFrame) -> DataFrame:
    """Successful responses with the members the job reads: base, timestamp and rates."""
    d = distinct_payloads(decode_payloads(payloads.where(F.col("http_status") == 200)))
    parsed = F.col("parsed")
    return d.select(
        "payload_id", parsed.alias("parsed"),
        F.coalesce(F.col("has_base"), F.lit(False)).alias("has_base"),
        F.coalesce(F.col("has_timestamp"), F.lit(False)).alias("has_timestamp"),
        F.coalesce(F.col("has_rates"), F.lit(False)).alias("has_rates"),
        F.when(F.col("base_kind") == "string", F.col("base_text")).alias("base"),
        F.col("timestamp_text"),
        F.col("rates_json"))


def with_defaults(payloads: DataFrame) -> DataFrame:
    """Parsed object bodies with the job's defaults applied to base, timestamp and rates."""
    d = distinct_payloads(decode_payloads(payloads.where(F.col("http_status") == 200)))
    d = d.where(F.col("parsed"))
    n_entries = (F.when(F.col("rates_kind") == "object", F.size("rate_keys"))
                 .when(F.col("rates_kind") == "absent", F.lit(0)))
    return d.select("payload_id", base_currency_with_default().alias("base_currency"),
                    timestamp_with_default().alias("timestamp"), "rates_kind",
                    n_entries.cast("int").alias("n_entries"))


def _explode_entries(decoded: DataFrame, extra: list[str], missing_timestamp: str | None = "None") -> DataFrame:
    rows = decoded.select(*extra, base_currency_with_default().alias("base_currency"),
                          timestamp_with_default(missing_timestamp).alias("timestamp"),
                          F.explode(_entries()).alias("e"))
    return rows.select(*extra, F.col("e.key").alias("currency"), F.col("e.text").alias("rate_text"),
                       F.col("e.kind").alias("rate_kind"), "base_currency", "timestamp")


def exploded_entries(payloads: DataFrame) -> DataFrame:
    """One row per successful object body and distinct rates key (last value wins), unchecked."""
    d = distinct_payloads(decode_payloads(payloads.where(F.col("http_status") == 200)))
    d = d.where(F.col("parsed") & (F.col("rates_kind") == "object"))
    return _explode_entries(d, ["payload_id"]).select(
        "payload_id", "currency", "rate_text", "base_currency", "timestamp", "rate_kind")


def typed_entries(entries: DataFrame) -> DataFrame:
    """Exploded entries cast to the rate schema, with ``valid`` telling numeric rates."""
    rate = _rate_value(F.col("rate_kind"), F.col("rate_text"))
    return entries.select("payload_id", "currency", rate.alias("rate"), "base_currency",
                          "timestamp", rate.isNotNull().alias("valid"))


def accepted_rate_rows(classified: DataFrame, keep: list[str] | None = None,
                       missing_timestamp: str | None = "None") -> DataFrame:
    """Rate rows of the accepted payloads of :func:`classify_payloads`.

    ``keep`` names extra payload columns to carry (for example ``received_at``);
    ``missing_timestamp`` is stored for a missing or null timestamp (pass None
    for a SQL NULL instead of the text None).
    """
    extra = ["payload_id"] + list(keep or [])
    accepted = classified.where(F.col("reason").isNull() & (F.col("rates_kind") == "object"))
    rows = _explode_entries(accepted, extra, missing_timestamp)
    return rows.select(*extra, "currency", _rate_value(F.col("rate_kind"), F.col("rate_text")).alias("rate"),
                       "base_currency", "timestamp")


def accepted_payloads(classified: DataFrame) -> DataFrame:
    """Accepted payloads with their defaults applied (also those without any rate)."""
    return classified.where(F.col("reason").isNull()).select(
        "payload_id", "received_at", base_currency_with_default().alias("base_currency"),
        timestamp_with_default().alias("timestamp"), "rates_kind", "rate_keys", "rate_texts", "rate_kinds")


def rejected_payloads(classified: DataFrame) -> DataFrame:
    """One row per rejected payload with the first rule it breaks."""
    return classified.where(F.col("reason").isNotNull()).select(
        "payload_id", "http_status", "received_at", "reason")


def watchlist_rows(rate_rows: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """Keep rate rows of the monitored currencies (exact text)."""
    return rate_rows.where(F.col("currency").isin(currencies or WATCHLIST))


def latest_accepted_snapshot(classified: DataFrame) -> DataFrame:
    """Rate rows of the single latest accepted payload (latest received_at, then payload_id).

    This is what the stored table holds after ingesting responses one at a
    time in arrival order, each run replacing the table.
    """
    accepted = classified.where(F.col("reason").isNull())
    latest = accepted.agg(F.max_by("payload_id", F.struct("received_at", "payload_id")).alias("payload_id"))
    rows = accepted_rate_rows(classified)
    # ``latest`` is a global aggregate: exactly one row.
    return rows.join(F.broadcast(latest), "payload_id", "left_semi").select(*STORED_RATE_COLUMNS)


def snapshot_versions(classified: DataFrame) -> DataFrame:
    """Group accepted payloads by snapshot (base, timestamp) and count distinct rate sets."""
    accepted = classified.where(F.col("reason").isNull())
    accepted = accepted.select("payload_id", "received_at",
                               base_currency_with_default().alias("base_currency"),
                               timestamp_with_default().alias("timestamp"), "rate_keys", "rate_texts",
                               "rate_kinds").where(F.col("timestamp") != "None")
    pairs = F.transform(_entries(), lambda e: F.struct(e["key"].alias("currency"),
                                                       _rate_value(e["kind"], e["text"]).alias("rate")))
    rate_set = F.array_sort(F.coalesce(pairs, F.array().cast("array<struct<currency:string,rate:double>>")))
    sets = accepted.withColumn("rate_set", rate_set)
    order = F.struct("received_at", "payload_id")
    return sets.groupBy("base_currency", "timestamp").agg(
        F.min_by("payload_id", order).alias("kept_payload_id"),
        F.count("*").alias("n_payloads"),
        F.count_distinct("rate_set").alias("n_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def currency_coverage(rate_rows: DataFrame) -> DataFrame:
    """Per currency: payloads listing it, distinct bases, and the snapshot span covered."""
    ts = epoch_seconds_to_timestamp(integer_text_to_long(F.col("timestamp")))
    return rate_rows.withColumn("snapshot_ts", ts).groupBy("currency").agg(
        F.count_distinct("payload_id").alias("n_payloads"),
        F.count_distinct("base_currency").alias("n_bases"),
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"))

"""A plain-Python statement of the rate rules, used as the expected result in tests.

It decodes bodies with the standard ``json`` module (numbers kept as their
text) and applies the rules row by row with pandas: slow, direct, and written
independently of the Spark jobs.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
WATCH = ["EUR", "GBP", "JPY", "AUD", "CAD", "IDR", "SGD", "MYR"]
EPOCH = datetime(1970, 1, 1)


class Obj(list):
    """A JSON object as its (key, value) pairs in written order."""


class Num(str):
    """A JSON number, kept as written."""


def _reject(name):
    raise ValueError(name)


def decode(body):
    if body is None:
        return None
    try:
        value = json.loads(body, object_pairs_hook=Obj, parse_float=Num, parse_int=Num, parse_constant=_reject)
    except ValueError:
        return None
    return value if isinstance(value, Obj) else None


def member(obj: Obj, name: str):
    found, value = False, None
    for k, v in obj:
        if k == name:
            found, value = True, v
    return found, value


def kind(v) -> str:
    if isinstance(v, Obj):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, Num):
        return "number"
    if isinstance(v, str):
        return "string"
    if v is True:
        return "true"
    if v is False:
        return "false"
    return "null"


def scalar_text(v):
    k = kind(v)
    if k in ("number", "string"):
        return str(v)
    if k in ("true", "false", "null"):
        return k
    return None


def resolved_rates(rates: Obj) -> dict:
    out = {}
    for k, v in rates:
        out[k] = v
    return out


def rate_value(v):
    if isinstance(v, Num):
        return float(v)
    if kind(v) == "string" and DECIMAL.fullmatch(v):
        return float(v)
    return None


def payload_rows(payloads: pd.DataFrame) -> list[dict]:
    """One dict per distinct payload with everything the rules need."""
    out = []
    for rec in payloads.drop_duplicates("payload_id").to_dict("records"):
        obj = decode(rec["body"]) if rec["http_status"] == 200 else None
        info = dict(rec, obj=obj, reason=None, rates=None)
        if rec["http_status"] != 200:
            info["reason"] = "status"
        elif obj is None:
            info["reason"] = "malformed"
        else:
            has_rates, rates = member(obj, "rates")
            if has_rates and kind(rates) != "object":
                info["reason"] = "rates_type"
            else:
                resolved = resolved_rates(rates) if has_rates else {}
                info["rates"] = resolved
                if any(rate_value(v) is None for v in resolved.values()):
                    info["reason"] = "rate_value"
            has_base, base = member(obj, "base")
            info["base_currency"] = "USD" if not has_base else (None if base is None else scalar_text(base))
            has_ts, ts = member(obj, "timestamp")
            info["timestamp"] = "None" if (not has_ts or ts is None) else scalar_text(ts)
        out.append(info)
    return out


def accepted_rows(payloads: pd.DataFrame, with_received: bool = False) -> pd.DataFrame:
    rows = []
    for p in payload_rows(payloads):
        if p["reason"] is None:
            for currency, v in p["rates"].items():
                row = {"payload_id": p["payload_id"], "currency": currency, "rate": rate_value(v),
                       "base_currency": p["base_currency"], "timestamp": p["timestamp"]}
                if with_received:
                    row["received_at"] = p["received_at"]
                rows.append(row)
    cols = ["payload_id", "currency", "rate", "base_currency", "timestamp"] + (["received_at"] if with_received else [])
    return pd.DataFrame(rows, columns=cols)


def quarantine(payloads: pd.DataFrame) -> pd.DataFrame:
    rows = [{"payload_id": p["payload_id"], "http_status": p["http_status"], "received_at": p["received_at"],
             "reason": p["reason"]} for p in payload_rows(payloads) if p["reason"] is not None]
    return pd.DataFrame(rows, columns=["payload_id", "http_status", "received_at", "reason"])


def _utc_naive(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts


def history(payloads: pd.DataFrame) -> pd.DataFrame:
    rows = accepted_rows(payloads, with_received=True)
    rows = rows[rows["base_currency"].notna() & rows["timestamp"].str.fullmatch(r"[+-]?[0-9]+")]
    rows = rows.assign(snapshot_ts=[EPOCH + timedelta(seconds=int(t)) for t in rows["timestamp"]],
                       received_at=[_utc_naive(t) for t in rows["received_at"]])
    rows = rows.sort_values(["received_at", "payload_id"])
    last = rows.groupby(["base_currency", "currency", "snapshot_ts"], as_index=False).last()
    return last[["base_currency", "currency", "snapshot_ts", "rate", "payload_id", "received_at"]]


def usd_history(payloads: pd.DataFrame) -> pd.DataFrame:
    h = history(payloads)
    return h[h["base_currency"] == "USD"][["currency", "snapshot_ts", "rate", "payload_id"]].reset_index(drop=True)


def daily_close(usd: pd.DataFrame) -> pd.DataFrame:
    u = usd.assign(day=usd["snapshot_ts"].dt.normalize()).sort_values("snapshot_ts")
    g = u.groupby(["currency", "day"], as_index=False)
    out = g.agg(close_ts=("snapshot_ts", "max"), close=("rate", "last"), n_snapshots=("rate", "size"))
    return out[["currency", "day", "close_ts", "close", "n_snapshots"]]


def daily_ohlc(usd: pd.DataFrame) -> pd.DataFrame:
    u = usd.assign(day=usd["snapshot_ts"].dt.normalize()).sort_values("snapshot_ts")
    g = u.groupby(["currency", "day"], as_index=False)
    return g.agg(open=("rate", "first"), high=("rate", "max"), low=("rate", "min"), close=("rate", "last"),
                 n_snapshots=("rate", "size"))


def day_change(usd: pd.DataFrame) -> pd.DataFrame:
    c = daily_close(usd).sort_values(["currency", "day"])
    c["prev_day"] = c.groupby("currency")["day"].shift(1)
    c["prev_close"] = c.groupby("currency")["close"].shift(1)
    c["gap_days"] = (c["day"] - c["prev_day"]).dt.days
    c["change"] = [a / b - 1 if (b == b and b is not None and b != 0) else None
                   for a, b in zip(c["close"], c["prev_close"])]
    return c[["currency", "day", "close", "prev_day", "prev_close", "gap_days", "change"]]


def rolling_volatility(usd: pd.DataFrame) -> pd.DataFrame:
    c = day_change(usd)
    c = c[(c["close"] > 0) & (c["prev_close"] > 0)].copy()
    c["r"] = np.log(c["close"] / c["prev_close"])
    rows = []
    for cur, g in c.groupby("currency"):
        for day in g["day"]:
            win = g[(g["day"] > day - timedelta(days=30)) & (g["day"] <= day)]["r"]
            rows.append({"currency": cur, "day": day, "n_returns": len(win),
                         "vol_30d": float(win.std(ddof=1)) if len(win) >= 2 else None})
    return pd.DataFrame(rows, columns=["currency", "day", "n_returns", "vol_30d"])


def outliers(usd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for cur, g in usd.groupby("currency"):
        secs = np.array([(t - EPOCH).total_seconds() for t in g["snapshot_ts"]])
        rates = g["rate"].to_numpy()
        for t, s, r in zip(g["snapshot_ts"], secs, rates):
            med = float(np.median(rates[np.abs(secs - s) <= 604800]))
            dev = r / med - 1
            if abs(dev) > 0.05:
                rows.append({"currency": cur, "snapshot_ts": t, "rate": r, "median_rate": med, "deviation": dev})
    return pd.DataFrame(rows, columns=["currency", "snapshot_ts", "rate", "median_rate", "deviation"])


def missing_days(usd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    days = usd.assign(day=usd["snapshot_ts"].dt.normalize())
    for cur, g in days.groupby("currency"):
        seen = set(g["day"])
        d = min(seen) + timedelta(days=1)
        while d < max(seen):
            if d not in seen:
                rows.append({"currency": cur, "day": d})
            d += timedelta(days=1)
    return pd.DataFrame(rows, columns=["currency", "day"])


def cross(usd: pd.DataFrame) -> pd.DataFrame:
    w = usd[usd["currency"].isin(WATCH) & (usd["rate"] > 0)]
    m = w.merge(w, on="snapshot_ts", suffixes=("_f", "_t"))
    m = m[m["currency_f"] != m["currency_t"]]
    return pd.DataFrame({"snapshot_ts": m["snapshot_ts"], "from_currency": m["currency_f"],
                         "to_currency": m["currency_t"], "cross": m["rate_t"] / m["rate_f"]})


def rebase(usd: pd.DataFrame, base: str = "EUR") -> pd.DataFrame:
    rows = []
    for ts, g in usd.groupby("snapshot_ts"):
        b = g[(g["currency"] == base) & (g["rate"] > 0)]
        if b.empty:
            continue
        br = float(b["rate"].iloc[0])
        rates = dict(zip(g["currency"], g["rate"]))
        rates.setdefault("USD", 1.0)
        for c, r in rates.items():
            rows.append({"snapshot_ts": ts, "base_currency": base, "currency": c,
                         "rate": 1.0 if c == base else r / br})
    return pd.DataFrame(rows, columns=["snapshot_ts", "base_currency", "currency", "rate"])


def latest_per_currency(usd: pd.DataFrame) -> pd.DataFrame:
    u = usd.sort_values("snapshot_ts")
    return u.groupby("currency", as_index=False).last()[["currency", "snapshot_ts", "rate", "payload_id"]]


def is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)

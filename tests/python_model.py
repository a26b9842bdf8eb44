"""A slow, plain-Python model of message classification, used to check the Spark plans.

It follows the written rules directly (``json.loads`` plus explicit
coercion), one message at a time, with no shared code.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

POLICY_FIELDS = [("event_id", "s"), ("event_type", "s"), ("event_timestamp", "i"), ("policy_number", "s"),
                 ("customer_id", "s"), ("product_code", "s"), ("product_name", "s"), ("coverage_amount", "i"),
                 ("annual_premium", "i"), ("policy_start_date", "s"), ("policy_end_date", "s"),
                 ("agent_id", "s"), ("channel", "s")]
CLAIM_FIELDS = [("event_id", "s"), ("event_type", "s"), ("event_timestamp", "i"), ("claim_id", "s"),
                ("policy_number", "s"), ("customer_id", "s"), ("claim_type", "s"), ("claim_amount", "i"),
                ("approved_amount", "i"), ("rejection_reason", "n"), ("days_to_process", "i")]
PREMIUM_FIELDS = [("event_id", "s"), ("event_type", "s"), ("event_timestamp", "i"), ("policy_number", "s"),
                  ("customer_id", "s"), ("due_date", "s"), ("payment_date", "n"), ("amount", "i"),
                  ("payment_method", "s"), ("days_overdue", "i")]
TOPICS = {"policy_events": ("policy", POLICY_FIELDS), "claim_events": ("claim", CLAIM_FIELDS),
          "premium_events": ("premium", PREMIUM_FIELDS)}
CHANNELS = {"AGENT", "BANCASSURANCE", "DIRECT", "DIGITAL"}


def _no_nan(token):
    raise ValueError(f"not standard JSON: {token}")


def parse(value: bytes | None):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, parse_constant=_no_nan)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


_INT_TEXT = re.compile(r"\s*[+-]?[0-9]+(\.0*)?\s*")


def coerce_int(x):
    """(ok, value) for an integer field."""
    if isinstance(x, bool):
        return True, int(x)
    if isinstance(x, int):
        return True, x
    if isinstance(x, float):
        if math.isfinite(x) and x == int(x):
            return True, int(x)
        return False, None
    if isinstance(x, str):
        if _INT_TEXT.fullmatch(x):
            return True, int(x.strip().split(".")[0])
        return False, None
    return False, None


def loss_ratio_units(approved: int, claimed: int) -> int:
    if claimed <= 0:
        return 0
    return int(round(round(approved / claimed, 4) * 10000))


def real_date(s: str | None) -> bool:
    if s is None:
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        d = dt.date.fromisoformat(s)
    except ValueError:
        return False
    return d.year >= 1


def classify(topic: str, value: bytes | None) -> tuple[str | None, str | None]:
    """(stage, reason) of one message; (None, None) when accepted."""
    obj = parse(value)
    if obj is None:
        return "parse", "json_parse_error"
    if topic not in TOPICS:
        return "topic", f"unknown_topic: {topic}"
    kind, fields = TOPICS[topic]
    errors, v = 0, {}
    for name, k in fields:
        if name not in obj:
            errors += 1
            continue
        x = obj[name]
        if k == "i":
            ok, val = coerce_int(x)
        elif k == "n":
            ok, val = (x is None or isinstance(x, str)), x
        else:
            ok, val = isinstance(x, str), x
        if not ok:
            errors += 1
        v[name] = val
    if errors:
        return "schema", f"schema_validation: {errors} error(s)"
    msgs = []
    if kind == "policy":
        if v["channel"] not in CHANNELS:
            msgs.append(f"unknown channel: {v['channel']}")
        if v["coverage_amount"] <= 0:
            msgs.append("coverage_amount must be positive")
        if v["annual_premium"] <= 0:
            msgs.append("annual_premium must be positive")
    elif kind == "claim":
        if v["claim_amount"] <= 0:
            msgs.append("claim_amount must be positive")
        if v["event_type"] == "CLAIM_APPROVED" and v["approved_amount"] <= 0:
            msgs.append("approved_amount must be positive for CLAIM_APPROVED")
        if v["event_type"] == "CLAIM_REJECTED" and not v["rejection_reason"]:
            msgs.append("rejection_reason required for CLAIM_REJECTED")
    else:
        if v["amount"] <= 0:
            msgs.append("amount must be positive")
        if v["event_type"] == "PREMIUM_PAID" and not v["payment_date"]:
            msgs.append("payment_date required for PREMIUM_PAID")
        if v["days_overdue"] < 0:
            msgs.append("days_overdue cannot be negative")
    if msgs:
        return "rules", "business_validation: " + "; ".join(msgs)
    bad = []
    if not (-62135596800000 <= v["event_timestamp"] <= 253402300799999):
        bad.append("event_timestamp")
    for name, _ in fields:
        if name.endswith("_date") and not real_date(v[name]):
            bad.append(name)
        if name in ("days_to_process", "days_overdue") and not (-2 ** 31 <= v[name] < 2 ** 31):
            bad.append(name)
        if name in ("coverage_amount", "annual_premium", "claim_amount", "approved_amount", "amount") \
                and not (-2 ** 63 <= v[name] < 2 ** 63):
            bad.append(name)
    if kind == "claim":
        ratio = v["approved_amount"] / v["claim_amount"] if v["claim_amount"] > 0 else 0.0
        if not math.isfinite(ratio) or abs(round(ratio, 4)) >= 100:
            bad.append("loss_ratio")
    if bad:
        return "storage", "storage_validation: " + ", ".join(bad)
    return None, None


def stored_values(topic: str, value: bytes) -> dict:
    """Typed values an accepted message is stored with (epoch ms for the timestamp)."""
    obj = parse(value)
    kind, fields = TOPICS[topic]
    out = {}
    for name, k in fields:
        x = obj[name]
        if k == "i":
            out[name] = coerce_int(x)[1]
        elif name.endswith("_date"):
            out[name] = dt.date.fromisoformat(x) if x is not None else None
        else:
            out[name] = x
    if kind == "claim":
        out["loss_ratio"] = loss_ratio_units(out["approved_amount"], out["claim_amount"])
    if kind == "premium":
        out["is_lapse_risk"] = out["days_overdue"] >= 30
    return out

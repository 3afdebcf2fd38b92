"""Plain-Python versions of the jobs' rules, used as brute-force oracles on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from signupflow.schemas import EVENT_FIELDS

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")
WHITESPACE = " \t\n\x0b\x0c\r"
EPOCH = dt.datetime(1970, 1, 1)


def table(data_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            elif isinstance(v, dict):
                r[k] = {
                    kk: (vv.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(vv, dt.datetime) and vv.tzinfo else vv)
                    for kk, vv in v.items()
                }
    return rows


def parse_object(value: bytes | None):
    """The payload as a dict, or None unless it is one JSON object in valid UTF-8."""
    if value is None or len(value) == 0:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if event_time(as_text(obj.get("timestamp"))) is None:
        return "no_event_time"
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def event_time(text: str | None):
    if text is None or not ISO.fullmatch(text):
        return None
    t = text if re.search(r"(Z|[+-][0-9]{2}:[0-9]{2})$", text) else text + "Z"
    try:
        parsed = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(value: bytes | None) -> dict:
    obj = parse_object(value)
    out = {}
    for f in EVENT_FIELDS:
        v = None if obj is None else obj.get(f)
        out[f] = event_time(as_text(v)) if f == "timestamp" else as_text(v)
    return out


def canonical(v):
    """Field value for comparison: JSON object or array text compared as parsed JSON."""
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=repr)


def email_key(email: str) -> str:
    return email.strip(WHITESPACE).lower()


def micros(ts: dt.datetime) -> int:
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def floor_to(ts: dt.datetime, seconds: int) -> dt.datetime:
    step = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=micros(ts) // step * step)


def unique_positions(messages: list[dict]) -> list[dict]:
    seen, out = set(), []
    for m in messages:
        key = (m["topic"], m["partition"], m["offset"])
        if key not in seen:
            seen.add(key)
            out.append(m)
    return out

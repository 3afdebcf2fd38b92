"""Jobs without reference SQL against plain-Python brute force, on sf0.01 and the odd copy."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

import pytest
from signupflow.plans import profiles, store_jobs, streams, topic_reports, window_counts
from signupflow.schemas import EVENT_FIELDS, PROFILE_PATHS
from tests import brute as B

MIN2 = dt.timedelta(minutes=2)
T0 = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    messages = B.table(data_dir, "signup_messages")
    for m in messages:
        m["decoded"] = B.decode(m["value"])
    return data_dir, messages


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return B.canon_rows(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_users_matches_python_decoder(spark, data):
    data_dir, messages = data
    got = spark_rows(streams.ingest_users(spark, data_dir))
    want = B.canon_rows(tuple(m["decoded"][f] for f in EVENT_FIELDS) for m in messages)
    assert got == want


def test_dedupe_keeps_first_position_per_id(spark, data):
    data_dir, messages = data
    first = {}
    keep = []
    for m in B.unique_positions(messages):
        i = m["decoded"]["id"]
        key = (m["timestamp"], m["partition"], m["offset"])
        if i is None:
            keep.append((m["partition"], m["offset"], None, m["decoded"]["timestamp"]))
        elif i not in first or key < first[i][0]:
            first[i] = (key, m)
    keep += [(m["partition"], m["offset"], i, m["decoded"]["timestamp"]) for i, (_, m) in first.items()]
    assert spark_rows(topic_reports.dedupe_redelivered_messages(spark, data_dir)) == B.canon_rows(keep)
    got = spark_rows(streams.ingest_users_deduplicated(spark, data_dir))
    want_rows = [(i, m) for i, (_, m) in first.items()]
    want = [tuple(m["decoded"][f] for f in EVENT_FIELDS) for _, m in want_rows]
    want += [tuple(m["decoded"][f] for f in EVENT_FIELDS) for m in B.unique_positions(messages) if m["decoded"]["id"] is None]
    assert got == B.canon_rows(want)


def test_archive_and_tap(spark, data):
    data_dir, messages = data
    archive = streams.archive_raw_messages(spark, data_dir)
    want = {(m["partition"], m["offset"]) for m in messages}
    got = [(r.partition, r.offset) for r in archive.select("partition", "offset").collect()]
    assert sorted(got) == sorted(want)
    tap = {(r.partition, r.offset): r.valid_utf8 for r in streams.topic_tap(spark, data_dir).collect()}
    for m in messages:
        v = m["value"]
        ok = None if v is None else B.reason(v) != "invalid_utf8" if len(v) else True
        assert tap[(m["partition"], m["offset"])] == ok


def test_quarantine_reasons_and_error_rate(spark, data):
    data_dir, messages = data
    got = spark_rows(topic_reports.quarantine_bad_messages(spark, data_dir), ["partition", "offset", "reason"])
    want = [(m["partition"], m["offset"], B.reason(m["value"])) for m in messages if B.reason(m["value"])]
    assert got == B.canon_rows(want)
    per_hour = collections.Counter((B.floor_to(m["timestamp"], 3600), B.reason(m["value"])) for m in messages)
    hours = collections.Counter(B.floor_to(m["timestamp"], 3600) for m in messages)
    rates = {(r.hour_start, r.reason): (r.messages, r.share) for r in topic_reports.decode_error_rate_per_hour(spark, data_dir).collect()}
    assert set(rates) == set(per_hour)
    for k, n in per_hour.items():
        assert rates[k][0] == n and math.isclose(rates[k][1], n / hours[k[0]])


def test_field_completeness_and_schema_loss(spark, data):
    data_dir, messages = data
    got = {(r.hour_start, r.field): (r.messages, r.filled) for r in topic_reports.field_completeness_per_hour(spark, data_dir).collect()}
    hours = collections.Counter(B.floor_to(m["timestamp"], 3600) for m in messages)
    for f in EVENT_FIELDS:
        filled = collections.Counter(B.floor_to(m["timestamp"], 3600) for m in messages if m["decoded"][f] is not None)
        for h, n in hours.items():
            assert got[(h, f)] == (n, filled.get(h, 0))
    loss = {r.field: (r.intended_filled, r.lost) for r in topic_reports.schema_mismatch_report(spark, data_dir).collect()}
    for f in EVENT_FIELDS:
        filled = [m for m in messages if m["decoded"][f] is not None]
        if f == "id":
            lost = [m for m in filled if B.as_text((B.parse_object(m["value"]) or {}).get("_id")) is None]
        elif f == "dob":
            lost = filled
        elif f == "username":
            lost = [m for m in filled if not B.re.fullmatch(r"[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?", m["decoded"][f]) or _bad_date(m["decoded"][f])]
        else:
            lost = []
        assert loss[f] == (len(filled), len(lost)), f


def _bad_date(text: str) -> bool:
    parts = text.split("-") + ["01", "01"]
    try:
        dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
        return False
    except ValueError:
        return True


def test_watermark_backfills_match_simulation(spark, data):
    data_dir, messages = data
    rows = []
    for m in messages:
        b = (B.micros(m["timestamp"]) - B.micros(T0)) // 60_000_000
        rows.append((b, m["decoded"]["gender"], m["decoded"]["timestamp"]))
    batches = sorted({b for b, _, _ in rows})
    max_before, running, marks = {}, None, {}
    by_batch = collections.defaultdict(list)
    for r in rows:
        by_batch[r[0]].append(r)
    for b in batches:
        marks[b] = None if running is None else running - MIN2
        times = [t for _, _, t in by_batch[b] if t is not None]
        if times:
            running = max(times) if running is None else max(running, max(times))
        max_before[b] = running
    kept = collections.defaultdict(lambda: [0, 0, 0])
    dropped = collections.Counter()
    for b, g, t in rows:
        if t is None:
            continue
        start = B.floor_to(t, 60)
        if marks[b] is not None and start + dt.timedelta(minutes=1) <= marks[b]:
            dropped[b] += 1
            continue
        c = kept[start]
        c[0] += g == "male"
        c[1] += g == "female"
        c[2] += 1
    update = {r.window_start: (r.male_count, r.female_count, r.total_count) for r in window_counts.count_signups_update(spark, data_dir).collect()}
    assert update == {k: tuple(v) for k, v in kept.items()}
    final = max(t for _, _, t in rows if t is not None) - MIN2
    append = {r.window_start: (r.male_count, r.female_count, r.total_count) for r in window_counts.count_signups_append(spark, data_dir).collect()}
    assert append == {k: tuple(v) for k, v in kept.items() if k + dt.timedelta(minutes=1) <= final}
    drops = {r.batch_id: (r.dropped, r.watermark) for r in window_counts.watermark_dropped_rows(spark, data_dir).collect()}
    assert drops == {b: (n, marks[b]) for b, n in dropped.items()}
    all_counted = sum(1 for _, _, t in rows if t is not None)
    assert sum(n for n, _ in drops.values()) == all_counted - sum(v[2] for v in update.values())


def test_per_batch_counts_and_preview(spark, data):
    data_dir, messages = data
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for m in messages:
        b = (B.micros(m["timestamp"]) - B.micros(T0)) // 60_000_000
        t = m["decoded"]["timestamp"]
        if b < 0 or t is None:
            continue
        c = counts[(b, B.floor_to(t, 60))]
        c[0] += m["decoded"]["gender"] == "male"
        c[1] += m["decoded"]["gender"] == "female"
        c[2] += 1
    want = {k: tuple(v) for k, v in counts.items()}
    for job in (streams.count_signups_per_batch, streams.ingest_and_count_per_batch):
        got = {(r.batch_id, r.window_start): (r.male_count, r.female_count, r.total_count) for r in job(spark, data_dir).collect()}
        assert got == want
    ranks = collections.defaultdict(list)
    for b, w in sorted(want):
        ranks[b].append(w)
    preview = {(r.batch_id, r.window_start): r.rank for r in window_counts.preview_windows(spark, data_dir).collect()}
    assert preview == {(b, w): i + 1 for b, ws in ranks.items() for i, w in enumerate(ws[:20])}


def test_email_statistics(spark, data):
    data_dir, messages = data
    unique = [m for m in B.unique_positions(messages) if m["decoded"]["email"] is not None]
    per_email = collections.Counter(B.email_key(m["decoded"]["email"]) for m in unique)
    n = len(unique)
    hitters = {r.email: r.est_signups for r in topic_reports.heavy_hitter_emails_approx(spark, data_dir).collect()}
    for e, c in per_email.items():
        if c >= 0.01 * n:
            assert e in hitters
        if c < 0.009 * n:
            assert e not in hitters
    for e, est in hitters.items():
        assert abs(est - per_email[e]) <= 0.001 * n
    ids = collections.defaultdict(set)
    for m in unique:
        if m["decoded"]["id"] is not None:
            ids[B.email_key(m["decoded"]["email"])].add(m["decoded"]["id"])
    ranked = sorted(per_email.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    top = [(r.rank, r.email, r.signups, r.distinct_ids) for r in topic_reports.top_repeat_signup_emails(spark, data_dir).collect()]
    assert sorted(top) == [(i + 1, e, c, len(ids[e])) for i, (e, c) in enumerate(ranked)]
    exact = {r.hour_start: r.distinct_emails for r in topic_reports.distinct_emails_per_hour(spark, data_dir).collect()}
    approx = {r.hour_start: r.approx_distinct_emails for r in topic_reports.distinct_emails_per_hour_approx(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for h, d in exact.items():
        assert abs(approx[h] - d) <= 0.05 * d


def test_lag_percentiles_ranks(spark, data):
    data_dir, messages = data
    lags = collections.defaultdict(list)
    for m in B.unique_positions(messages):
        t = m["decoded"]["timestamp"]
        if t is not None:
            lags[B.floor_to(m["timestamp"], 3600)].append((B.micros(m["timestamp"]) - B.micros(t)) / 1e6)
    got = {r.hour_start: r for r in topic_reports.event_lag_percentiles_approx(spark, data_dir).collect()}
    assert set(got) == set(lags)
    for h, values in lags.items():
        values.sort()
        n = len(values)
        r = got[h]
        assert r.messages == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v - 1e-9) + 1
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert any(abs(rank - target) <= 0.01 * n for rank in range(lo, hi + 1)) if n > 100 else lo <= target <= hi


def test_identity_components(spark, data):
    data_dir, messages = data
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for m in messages:
        d = m["decoded"]
        if d["id"] is None:
            continue
        parent.setdefault(d["id"], d["id"])
        keys = []
        if d["email"] is not None and B.email_key(d["email"]):
            keys.append("e:" + B.email_key(d["email"]))
        digits = "".join(ch for ch in (d["phone"] or "") if "0" <= ch <= "9")
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(d["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = d["id"]
    groups = collections.defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.id: (r.group_id, r.group_size) for r in topic_reports.link_user_identities(spark, data_dir).collect()}
    assert got == want


def _newest_first(ts):
    return (0, -B.micros(ts)) if ts is not None else (1, 0)


def test_user_store_merges(spark, data):
    data_dir, messages = data
    docs = B.table(data_dir, "user_docs")
    best = {}
    for d in docs:
        if d["id"] is not None:
            cand = (_newest_first(d["timestamp"]), 1, tuple(d[f] for f in EVENT_FIELDS), "store")
            best[d["id"]] = min(best.get(d["id"], cand), cand, key=lambda c: (c[0], c[1]))
    for m in messages:
        d = m["decoded"]
        if d["id"] is not None:
            cand = (_newest_first(d["timestamp"]), 0, tuple(d[f] for f in EVENT_FIELDS), "topic")
            best[d["id"]] = min(best.get(d["id"], cand), cand, key=lambda c: (c[0], c[1]))
    got = store_jobs.upsert_users(spark, data_dir).collect()
    ids = [r.id for r in got if r.id is not None]
    assert len(ids) == len(set(ids)) == len(best)
    got_by_id = {r.id: r for r in got if r.id is not None}
    for i, (k, _, fields, source) in best.items():
        r = got_by_id[i]
        assert r.source == source
        assert (r.timestamp is None) == (fields[-1] is None) and (r.timestamp is None or r.timestamp == fields[-1])
    orphans = [r for r in got if r.id is None]
    assert len(orphans) == sum(1 for d in docs if d["id"] is None)


def test_promote_json_strings(spark, data):
    data_dir, messages = data
    got = sorted((r.id or "", r.picture_kind, B.canonical(r.picture_value)) for r in store_jobs.promote_json_strings(spark, data_dir).collect())
    want = []
    for m in messages:
        d = m["decoded"]
        p = d["picture"]
        if p is None:
            kind, value = "null", None
        else:
            try:
                parsed = B.json.loads(p)
                kind = "object" if isinstance(parsed, dict) else "array" if isinstance(parsed, list) else "string"
            except ValueError:
                kind = "string"
            value = B.json.dumps(p) if kind == "string" else p
        want.append((d["id"] or "", kind, B.canonical(value) if kind != "string" else value))
    got_cmp = [(i, k, B.json.loads(v) if v is not None else None) for i, k, v in got]
    want_cmp = [(i, k, B.json.loads(v) if v is not None else None) for i, k, v in sorted(want, key=repr)]
    assert sorted(got_cmp, key=repr) == sorted(want_cmp, key=repr)


def _leaf(obj, path):
    cur = obj
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return False, None
        cur = cur[part]
    return True, cur


def test_profiles_reject_flatten_publish(spark, data):
    data_dir, _ = data
    replies = {}
    for r in B.table(data_dir, "profile_responses"):
        replies.setdefault(r["source_id"], r)
    want_reject, want_flat = {}, {}
    for sid, r in replies.items():
        try:
            body = B.json.loads(r["body"]) if r["body"] is not None else None
            ok_json = r["body"] is not None
        except ValueError:
            ok_json = False
        if not ok_json:
            want_reject[sid] = "not_json"
            continue
        results = body.get("results") if isinstance(body, dict) else None
        if not isinstance(results, list) or not results:
            want_reject[sid] = "no_results"
            continue
        first = results[0]
        leaves = [_leaf(first, p) for p in PROFILE_PATHS]
        if not all(found for found, _ in leaves):
            want_reject[sid] = "missing_field"
            continue
        want_flat[sid] = ([B.as_text(v) for _, v in leaves], len(results) - 1)
    got_reject = {r.source_id: r.reason for r in profiles.reject_bad_profiles(spark, data_dir).collect()}
    assert got_reject == want_reject
    flat = {r.source_id: r for r in profiles.flatten_profiles(spark, data_dir).collect()}
    assert set(flat) == set(want_flat)
    assert len(flat) + len(got_reject) == len(replies)
    cols = ["gender", "first_name", "last_name", "street_number", "street_name", "city", "state", "country", "post_code",
            "email", "username", "dob", "registered_date", "phone", "picture"]
    for sid, (leaves, ignored) in want_flat.items():
        r = flat[sid]
        assert [r[c] for c in cols] == leaves
        assert r.ignored_results == ignored
    events = {r.source_id: r for r in profiles.publish_signups(spark, data_dir).collect()}
    assert set(events) == set(want_flat)
    built = profiles.signup_events(spark, data_dir)
    assert built.columns == profiles.publish_signups(spark, data_dir).columns and built.count() == len(want_flat)
    for sid, (leaves, _) in want_flat.items():
        parts = leaves[3:8]
        want_address = None if any(p is None for p in parts) else f"{parts[0]} {parts[1]}, {parts[2]}, {parts[3]}, {parts[4]}"
        assert events[sid].address == want_address
        assert events[sid].post_code == leaves[8]
    assert len({e.id for e in events.values()}) == len(events)


def test_gender_model_holdout_accuracy(spark, data):
    data_dir, messages = data
    labels = {}
    for m in messages:
        d = m["decoded"]
        if d["id"] is not None and d["first_name"] is not None:
            labels.setdefault(d["id"], set()).add((d["first_name"], d["gender"]))
    got = {r.id: r.predicted for r in topic_reports.gender_from_first_name(spark, data_dir).collect()}
    assert set(got) == set(labels)
    assert set(got.values()) <= {"male", "female"}
    held = [(i, min(v)[1]) for i, v in labels.items() if i.startswith("f") and min(v)[1] in ("male", "female")]
    correct = sum(1 for i, g in held if got[i] == g)
    assert held and correct / len(held) >= 0.85


def test_forecast_is_seasonal_median(spark, data):
    data_dir, messages = data
    hourly = collections.Counter()
    for m in messages:
        t = m["decoded"]["timestamp"]
        if t is not None:
            hourly[B.floor_to(t, 3600)] += 1
    lo, hi = min(hourly), max(hourly)
    by_hour = collections.defaultdict(list)
    h = lo
    while h <= hi:
        by_hour[h.hour].append(hourly.get(h, 0))
        h += dt.timedelta(hours=1)
    got = window_counts.signup_volume_forecast(spark, data_dir).collect()
    assert [r.hour_start for r in sorted(got, key=lambda r: r.hour_start)] == [hi + dt.timedelta(hours=k) for k in range(1, 25)]
    for r in got:
        assert r.forecast_signups == statistics.median(by_hour[r.hour_start.hour])
        assert r.history_days == len(by_hour[r.hour_start.hour])
        assert r.low_signups <= r.forecast_signups <= r.high_signups


def test_window_laws(spark, data):
    data_dir, _ = data
    minutes = window_counts.gender_window_counts(spark, data_dir).collect()
    hours = {r.window_start: r for r in window_counts.gender_hourly_counts(spark, data_dir).collect()}
    rolled = collections.defaultdict(lambda: [0, 0, 0])
    for r in minutes:
        assert r.male_count + r.female_count <= r.total_count
        c = rolled[B.floor_to(r.window_start, 3600)]
        c[0] += r.male_count
        c[1] += r.female_count
        c[2] += r.total_count
    assert {k: (v.male_count, v.female_count, v.total_count) for k, v in hours.items()} == {k: tuple(v) for k, v in rolled.items()}
    cats = collections.defaultdict(dict)
    for r in window_counts.category_window_counts(spark, data_dir).collect():
        cats[r.window_start][r.gender] = r.signups
    for r in minutes:
        assert sum(cats[r.window_start].values()) == r.total_count
        assert cats[r.window_start].get("male", 0) == r.male_count
        assert cats[r.window_start].get("female", 0) == r.female_count

"""Linking ids into people: only keys that several ids share make links."""

from __future__ import annotations

from signupflow.operators import identity


def test_only_shared_keys_make_links(spark):
    # Ids, addresses and numbers made up for this test.
    rows = [("c", "x@a.test", "555 000 0001"), ("b", "X@a.test", "555 000 0002"), ("a", None, "5550000002"), ("c", "x@a.test", None)]
    rows += [(f"single {i}", f"{i}@b.test", f"555 100 {i:04}") for i in range(50)] + [("alone", None, None), (None, "x@a.test", None)]
    events = spark.createDataFrame(rows, "id string, email string, phone string")
    links = identity.shared_links(identity.link_edges(events))
    assert sorted(map(tuple, links.collect())) == [("b", "a"), ("c", "b")]
    groups = {r.id: (r.group_id, r.group_size) for r in identity.identity_groups(events).collect()}
    people = {i: ("a", 3) for i in "abc"}
    assert groups == people | {i: (i, 1) for i, *_ in rows if i and i not in people}

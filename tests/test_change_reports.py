"""Memberships, value histories and repeated requests against simple loops over the store."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from conftest import data_dir
from plain_store import PlainStore, norm

from nightjar.plans import change_history, membership

APPLIED = ("completed", "postprocessingerror")
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def store(request):
    return data_dir(request.param), PlainStore(data_dir(request.param))


def same(df, expected):
    found = [tuple(r) for r in df.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found


def today(s):
    return {(g, m) for g in s.of_kind(15) for m in s.all(g, "Member")}


def member_changes(s):
    for request in s.of_kind(26):
        at = s.largest(request, "CommittedTime")
        if at is None or not s.has(request, "RequestStatus", *APPLIED):
            continue
        for prop, value, operation in s.changes(request):
            if norm(prop) == "member" and norm(operation) in ("add", "delete"):
                for group in {t for t in s.all(request, "Target") if s.kinds.get(t) == 15}:
                    for member in s.by_id.get(norm(value), ()) if value is not None else ():
                        yield group, member, at, norm(operation) == "add", request


def test_memberships_as_of_a_moment(spark, store):
    folder, s = store
    as_of = dt.datetime(2025, 3, 15)
    earliest = {}
    for group, member, at, added, _ in member_changes(s):
        if at > as_of:
            earliest[group, member] = min(earliest.get((group, member), (at, added)), (at, added))
    now = today(s)
    then = {p for p in now | earliest.keys() if (not earliest[p][1] if p in earliest else p in now)}
    assert then != now
    same(membership.group_membership_as_of(spark, folder), [
        (g, m, s.largest(g, "DisplayName"), s.largest(m, "DisplayName"), (g, m) in now) for g, m in then])


def test_origin_of_every_membership(spark, store):
    folder, s = store
    latest = {}
    for group, member, at, added, request in member_changes(s):
        latest[group, member] = max(latest.get((group, member), (at, not added, request)), (at, not added, request))
    approvers = defaultdict(set)
    for response in s.of_kind(3):
        if s.has(response, "Decision", "approved"):
            for approval in s.all(response, "Approval"):
                for request in s.all(approval, "Request") if s.kinds.get(approval) == 2 else ():
                    approvers[request].update(s.all(response, "Creator"))
    expected = []
    for g, m in today(s):
        at, deleted, request = latest.get((g, m), (None, True, None))
        who = None if deleted else s.largest(request, "Creator")
        origin = (None,) * 5 if deleted else (request, at, who, who and s.largest(who, "DisplayName"), len(approvers[request]))
        expected.append((g, m, s.largest(g, "DisplayName"), s.largest(m, "DisplayName"), *origin))
    same(membership.membership_provenance(spark, folder), expected)


def test_value_history(spark, store):
    folder, s = store
    states = defaultdict(list)
    for request in s.of_kind(26):
        at = s.largest(request, "CommittedTime")
        if at is not None and s.has(request, "RequestStatus", *APPLIED):
            for prop, value, operation in s.changes(request):
                for target in set(s.all(request, "Target")) if norm(prop) not in change_history.MANY_VALUED else ():
                    value = None if norm(operation) == "delete" else value
                    states[target, norm(prop), at].append((value is not None, value or "", request))
    spans = defaultdict(list)
    for (target, prop, at), found in sorted(states.items()):
        known, value, request = max(found)
        value = value if known else None
        own = spans[target, prop]
        if not own or own[-1][1] != value:
            own.append((at, value, request))
    same(change_history.attribute_value_history(spark, folder), [
        (*key, at, after[0], value, request) for key, own in spans.items()
        for (at, value, request), after in zip(own, [*own[1:], (None,)])])


def test_denied_changes_that_were_made_later(spark, store):
    folder, s = store
    asked = defaultdict(lambda: (set(), set()))
    for request in s.of_kind(26):
        for place, statuses, attribute in ((0, ("denied",), "CommittedTime"), (1, APPLIED, "CreatedTime")):
            at = s.largest(request, attribute)
            if at is not None and s.has(request, "RequestStatus", *statuses):
                for change in s.changes(request):
                    for target in set(s.all(request, "Target")):
                        asked[target, *(norm(c) or "" for c in change)][place].add((at, request))
    expected = []
    for change, (denied, granted) in asked.items():
        for at, request in denied:
            later = min(((t, k) for t, k in granted if t > at and k != request), default=None)
            if later:
                shared = set(s.all(request, "Creator")) & set(s.all(later[1], "Creator"))
                expected.append((request, *change, at, later[1], later[0], bool(shared)))
    found = [tuple(r) for r in change_history.denied_then_granted(spark, folder).collect()]
    assert sorted(found) == sorted(expected)

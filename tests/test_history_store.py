"""The student history in buckets: equal to one merge of all calls, and rewritten only where touched."""

from __future__ import annotations

import datetime as dt
import os
import random

from gatehouse.operators import history
from gatehouse.operators.history_store import merge_version, read_history
from gatehouse.operators.timeline import call_steps, fold_calls
from gatehouse.workspace import Workspace
from tests.test_history import feed


def files(root):
    return {os.path.join(at, n) for at, _, names in os.walk(f"{root}/history") for n in names if n.startswith("part-")}


def sets(df):
    return sorted((tuple(r) for r in df.drop("student_sk").collect()), key=repr)


def test_merges_in_versions_equal_one_merge(spark):
    """Random calls, among them some that must fail because they name a student twice; all made up."""
    rng = random.Random(4)
    day = lambda: str(dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(200)))
    snap = lambda: (rng.choice([*"abcdefghijkl", None]), "Ines Okoro", rng.choice(["X", "Y"]), rng.choice(["1", "2", None]), day())
    calls = feed(spark, [[snap() for _ in range(rng.choice([1, 1, 2, 3]))] for _ in range(24)])
    whole, outcomes = history.merge_history(spark, history.parse_calls(calls), history.empty_history(spark))
    root, seen = Workspace(spark).table("store"), []
    for version, (first, last) in enumerate([(1, 9), (10, 10), (11, 24)]):
        part = calls.filter(f"feed_id BETWEEN {first} AND {last}")
        seen += merge_version(spark, root, version, part, buckets=4).collect()
        if version == 1:  # runs again after a stop
            merge_version(spark, root, version, part, buckets=4)
    assert sets(read_history(spark, root)) == sets(whole)
    assert sorted(map(tuple, seen)) == sorted(map(tuple, outcomes.collect()))
    keys = [r.student_sk for r in read_history(spark, root).collect()]
    assert len(set(keys)) == len(keys)


def test_a_small_call_leaves_other_buckets_alone(spark):
    start = [[(f"R{k}", "Ines Okoro", "X", "1", "2026-01-01") for k in range(400)], [("R7", "Ines Okoro", "Y", "1", "2026-02-01")]]
    calls, root = feed(spark, start), Workspace(spark).table("store")
    merge_version(spark, root, 0, calls.filter("feed_id = 1"), buckets=16)
    before = {f: os.path.getmtime(f) for f in files(root)}
    merge_version(spark, root, 1, calls.filter("feed_id = 2"), buckets=16)
    new = files(root) - before.keys()
    assert {f: os.path.getmtime(f) for f in before} == before and len({os.path.dirname(f) for f in new}) == 1
    assert read_history(spark, root).count() == 401 and read_history(spark, root, before=1).count() == 400


def test_the_fold_runs_without_python_workers(spark):
    """Every step of a merge stays in Spark's own expressions."""
    snaps = history.student_hash(history.snapshot_rows(history.parse_calls(feed(spark, [[("R1", "Ines Okoro", "X", None, "2026-01-01")]]))))
    for mode in (history.LITERAL, history.CONTIGUOUS):
        folded = fold_calls(snaps, history.empty_history(spark), call_steps(mode))
        plan = folded._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan

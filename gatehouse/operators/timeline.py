"""The merge steps of one student's history, as expressions over arrays.

All rows of a student's history, and all snapshots in order of their calls, sit
side by side in one row. Spark then applies call after call to the history
with ``aggregate``; no rows leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.dates import OPEN_END

LITERAL, CONTIGUOUS = "literal", "contiguous"

ROW = {
    "student_sk": "long", "full_name": "string", "program_code": "string", "section": "string", "effective_from": "date",
    "effective_to": "date", "is_current": "boolean", "version_no": "int", "row_hash": "string", "feed_id": "long", "position": "int",
}
_ROW_TYPE = f"struct<{', '.join(f'{name}: {kind}' for name, kind in ROW.items())}>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that it uses several times but that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _version(snap: Column, version: Column, end: Column, current: bool) -> Column:
    """The history row that a snapshot adds."""
    own = {"effective_to": end, "is_current": F.lit(current), "version_no": version}
    for name, value in own.items():  # new rows have no key yet, and neither has a snapshot
        snap = snap.withField(name, value)
    return snap


def _day_before(day: Column) -> Column:
    return F.date_sub(day, 1)


def _later(rows: Column, day: Column) -> Column:
    """Start dates after ``day``."""
    return F.transform(F.filter(rows, lambda r: r["effective_from"] > day), lambda r: r["effective_from"])


def _starts_on(rows: Column, day: Column) -> Column:
    return F.exists(rows, lambda r: r["effective_from"] == day)


def _add_late_literally(rows: Column, snaps: Column) -> Column:
    """Every late snapshot gets the next number and ends before the next start; nothing else moves."""
    top = F.array_max(F.transform(rows, lambda r: r["version_no"]))
    late = F.filter(snaps, lambda s: (F.size(_later(rows, s["effective_from"])) > 0) & ~_starts_on(rows, s["effective_from"]))
    ends = lambda s: _day_before(F.array_min(_later(rows, s["effective_from"])))
    return F.concat(rows, F.transform(late, lambda s: _version(s, top + 1, ends(s), False)))


def _insert_late(rows: Column, snaps: Column, version: Column) -> Column:
    """Late snapshots go in one by one, each trimming the version that was in force on its date."""

    def insert(held: Column, snap: Column) -> Column:
        day, inside = snap["effective_from"], held["rows"]
        in_force = lambda r: (r["effective_from"] < day) & (r["effective_to"] >= r["effective_from"])
        before = F.array_max(F.transform(F.filter(inside, in_force), lambda r: r["effective_from"]))
        trimmed = _with(before, lambda start: F.transform(inside, lambda r: F.when(
            in_force(r) & (r["effective_from"] == start), r.withField("effective_to", _day_before(day))
        ).otherwise(r)))
        return _with(_later(inside, day), lambda later: F.when((F.size(later) == 0) | _starts_on(inside, day), held).otherwise(
            F.struct(
                F.concat(trimmed, F.array(_version(snap, held["version"], _day_before(F.array_min(later)), False))).alias("rows"),
                (held["version"] + 1).alias("version"),
            )
        ))

    in_order = F.array_sort(F.transform(snaps, lambda s: F.struct(s["effective_from"], s["position"], s.alias("snap"))))
    start = F.struct(rows.alias("rows"), version.alias("version"))
    return F.aggregate(F.transform(in_order, lambda x: x["snap"]), start, insert, lambda held: held["rows"])


def _applied(rows: Column, snaps: Column, mode: str) -> Column:
    """A student's history after one call; null if the call must fail."""
    current = F.get(F.filter(rows, lambda r: r["is_current"]), F.lit(0))
    changes = _with(current, lambda now: F.filter(
        snaps, lambda s: (s["row_hash"] != now["row_hash"]) & (s["effective_from"] >= now["effective_from"])
    ))
    highest = F.array_max(F.transform(rows, lambda r: r["version_no"]))
    number = current["version_no"] + 1 if mode == LITERAL else highest + 1

    def changed(new: Column) -> Column:
        snap = F.get(new, F.lit(0))
        closed = F.transform(rows, lambda r: F.when(
            r["is_current"], r.withField("effective_to", _day_before(snap["effective_from"])).withField("is_current", F.lit(False))
        ).otherwise(r))
        after = F.when(F.size(new) == 0, rows).otherwise(F.concat(closed, F.array(_version(snap, number, F.lit(OPEN_END), True))))
        late = lambda rows: _add_late_literally(rows, snaps) if mode == LITERAL else _insert_late(rows, snaps, highest + 1 + F.size(new))
        return F.when(F.size(new) <= 1, _with(after, late))

    first = F.array(_version(F.get(snaps, F.lit(0)), F.lit(1), F.lit(OPEN_END), True))
    return F.when(F.size(rows) > 0, _with(changes, changed)).when(F.size(snaps) == 1, first)


def call_steps(mode: str) -> Column:
    """All calls in ``calls`` applied to the rows in ``held``: the new ``rows``, and the calls that must have ``failed``.

    A ``skipped`` call is judged like the others but changes nothing.
    """
    start = F.struct(F.col("held").cast(f"array<{_ROW_TYPE}>").alias("rows"), F.array().cast("array<long>").alias("failed"))
    step = lambda done, call: _with(_applied(done["rows"], call["snaps"], mode), lambda rows: F.struct(
        F.when(call["skipped"] | rows.isNull(), done["rows"]).otherwise(rows).alias("rows"),
        F.when(rows.isNull(), F.concat(done["failed"], F.array(call["feed_id"]))).otherwise(done["failed"]).alias("failed"),
    ))
    return F.aggregate("calls", start, step)


def fold_calls(snaps: DataFrame, state: DataFrame, steps: Column) -> DataFrame:
    """Apply each student's snapshots, call by call, to the student's rows in ``state``.

    ``snaps`` and ``state`` have ``external_ref`` and columns of ``ROW``; a true
    ``skipped`` in ``snaps`` marks calls that are only judged. ``steps`` comes
    from ``call_steps``, which takes long enough to be made only once.
    Returns one row per student: ``rows``, the new history, and ``failed``, the
    calls that must fail because they hold two new or two changed snapshots of
    the student. Students are shuffled once.
    """
    shaped = lambda df: df.select(
        "external_ref",
        *((F.col(n) if n in df.columns else F.lit(None)).cast(kind).alias(n) for n, kind in {**ROW, "skipped": "boolean"}.items())
    )
    both = shaped(snaps).union(shaped(state)).repartition("external_ref")
    calls = both.groupBy("external_ref", "feed_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("position").alias("place"), F.struct(*ROW).alias("row")))).alias("found"),
        F.coalesce(F.max("skipped"), F.lit(False)).alias("skipped"),
    )
    call = F.struct("feed_id", F.transform("found", lambda x: x["row"]).alias("snaps"), "skipped")
    students = calls.groupBy("external_ref").agg(
        F.flatten(F.collect_list(F.when(F.col("feed_id").isNull(), call["snaps"]))).alias("held"),
        F.array_sort(F.collect_list(F.when(F.col("feed_id").isNotNull(), call))).alias("calls"),
    )
    return students.select("external_ref", steps.alias("done")).select("external_ref", "done.*")

"""Late and missing copies are reported as time goes on, whatever the order of the rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from concordia.streaming.late_copies import notices, overdue, watch_copies

ROWS = "id string, at timestamp"
NOON = dt.datetime(2024, 5, 1, 12)
HOUR = dt.timedelta(hours=1)


def minutes(n):
    return NOON + dt.timedelta(minutes=n)


def run(spark, folder, state, batches):
    """Let one file of each side arrive at a time, and stop the query in between."""
    schema = spark.createDataFrame([], ROWS).schema
    for number, sides in batches:
        for side, rows in zip("ab", sides):
            spark.createDataFrame(rows, ROWS).coalesce(1).write.parquet(f"{folder}/{side}/n={number}")
        streams = [spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/{s}") for s in "ab"]
        watch_copies(*streams, state, HOUR)
    return {r["id"]: (r["copied_at"], r["status"]) for r in overdue(spark, state, HOUR).collect()}


def test_a_missing_copy_is_reported_and_corrected(spark, scratch):
    originals = [("1", minutes(0)), ("2", minutes(1)), ("3", minutes(2)), ("4", minutes(70))]
    first = run(spark, scratch, f"{scratch}/state", [
        (0, (originals, [("1", minutes(60)), ("unknown", minutes(5)), (None, minutes(6))])),
    ])
    assert first == {"2": (None, "missing"), "3": (None, "missing")}
    # The copy of 2 came in time but was read late; that of 3 was late; 4 runs out of time without news of its own.
    last = run(spark, scratch, f"{scratch}/state", [
        (1, ([], [("2", minutes(30)), ("3", minutes(90)), ("3", minutes(95))])),
        (2, ([], [("unknown", minutes(131))])),
    ])
    assert last == {"3": (minutes(90), "late"), "4": (None, "missing")}
    told = sorted((r["batch"], r["id"], r["status"]) for r in notices(spark, f"{scratch}/state").collect())
    newest = {i: status for _, i, status in told}
    assert newest == {"1": "in time", "2": "in time", "3": "late", "4": "missing"}
    assert told[:3] == [(0, "1", "in time"), (0, "2", "missing"), (0, "3", "missing")]


def test_order_and_batches_do_not_matter(spark, scratch):
    rng = random.Random(5)
    originals = [(str(i), minutes(7 * i)) for i in range(60)]
    copies = [(i, at + dt.timedelta(minutes=rng.choice([1, 60, 61, 500]))) for i, at in originals if rng.random() < 0.8]
    copies += rng.sample(copies, 9)
    clock = max(at for _, at in originals + copies)
    earliest = dict(copies)
    expected = {}
    for i, at in originals:
        copied = earliest.get(i)
        if copied and copied > at + HOUR:
            expected[i] = (copied, "late")
        elif not copied and at + HOUR < clock:
            expected[i] = (None, "missing")
    rng.shuffle(originals)
    rng.shuffle(copies)
    batches = [(0, (originals[:20], copies[:40])), (1, (originals[20:] + originals[:3], copies[40:]))]
    assert run(spark, scratch, f"{scratch}/state", batches) == expected
    assert overdue(spark, f"{scratch}/state", HOUR).where(F.col("original_at").isNull()).isEmpty()

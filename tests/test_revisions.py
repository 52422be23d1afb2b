"""Revisions of a group with many values, against a plain recount of each day."""

import datetime as dt
import random
from collections import Counter
from statistics import median

from daybook.plans.revisions import revisions

FIRST = dt.date(2021, 9, 1)


def rows_made(df):
    """The most rows that any step of the finished query put out."""
    def steps(node):
        inner = {"AdaptiveSparkPlan": "executedPlan", "ShuffleQueryStage": "plan", "BroadcastQueryStage": "plan", "ResultQueryStage": "plan"}.get(node.nodeName())
        children = [getattr(node, inner)()] if inner else [node.children().apply(i) for i in range(node.children().size())]
        made = node.metrics().get("numOutputRows")
        return max([made.get().value() if made.isDefined() else 0, *map(steps, children)])

    return steps(df._jdf.queryExecution().executedPlan())


def test_values_are_not_copied_from_day_to_day(spark):
    rng, days = random.Random(5), 40
    events = []
    for _ in range(3000):
        cents, day = rng.choice([None, *range(-500, 4000)]), rng.randrange(days)
        events.append((cents, day, 1))
        if rng.random() < 0.4 and day + 1 < days:
            events.append((cents, rng.randrange(day + 1, days), -1))
    rows = [("r", 2021, 9, 1, FIRST, "a", "m", c, FIRST + dt.timedelta(d), w) for c, d, w in events]
    schema = "report string, year int, month int, day int, date date, label string, measure string, cents bigint, known_on date, w bigint"
    df = revisions(spark.createDataFrame(rows, schema))
    got = {r.known_on: r for r in df.collect()}
    assert rows_made(df) < 2 * len(events)
    held = Counter()
    for d in range(days):
        for c, day, w in events:
            if day == d:
                held[c] += w
        values = [c for c, n in held.items() if c is not None for _ in range(n)]
        r = got[FIRST + dt.timedelta(d)]
        assert (r["sum"], r["min"], r["max"]) == (sum(values) / 100, min(values) / 100, max(values) / 100)
        assert r["median"] == round(median(values)) / 100

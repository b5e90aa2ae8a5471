"""The serving version at each change, against a replay of the changes made up here."""

import datetime as dt
import random

from churnwatch.operators.registry import PRODUCTION, serving_at_changes


def test_serving_versions_equal_a_replay(spark):
    rng = random.Random(3)
    at = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
    rows = [(f"m{rng.randrange(3)}", str(rng.randrange(1, 14)), rng.choice([PRODUCTION, PRODUCTION, "production", "Staging", None]), at(rng.randrange(200)))
            for _ in range(400)]
    rows = list({(m, v, t): (m, v, s, t) for m, v, s, t in rows}.values()) + [("one", "7", PRODUCTION, at(0)), ("none", "1", None, at(0))]
    stages, expected = {}, {}
    for m, v, s, t in sorted(rows, key=lambda r: r[3]):
        stages[m, v] = s
        expected[m, t] = max((int(b) for (a, b), stage in stages.items() if a == m and stage == PRODUCTION), default=None)
    found = serving_at_changes(spark.createDataFrame(rows + rows[:20], "model_name string, version string, stage string, changed_at timestamp"))
    assert {(r.model_name, r.t): r.serving and int(r.serving) for r in found.collect()} == expected

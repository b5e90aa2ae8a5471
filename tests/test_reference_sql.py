"""Every query with reference SQL returns what the SQL states, on two data sets.

``sf0.01`` is a regular sample; ``odd`` is a small copy with nulls, repeated
rows and repeated keys.
"""

import pytest

from churnwatch.plans import drift, extracts, features, model, runs, serving
from churnwatch.plans.reference_sql import reference_sql
from churnwatch.streaming import requests as streams
from tests.compare import assert_same, duck

QUERIES = {}
for module in (extracts, features, drift, model, runs, serving, streams):
    for name in reference_sql():
        if hasattr(module, name) and name not in QUERIES:
            QUERIES[name] = getattr(module, name)
QUERIES["extract_scan"] = extracts.extract_scan_query

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, data_dir), duck(data_dir), reference_sql()[name], rel=1e-9, abs_=1e-9)

"""Each job with reference SQL returns exactly what the SQL returns."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from txnlake.plans import changes, quality, reports, streams
from txnlake.plans.reference_sql import available, reference_sql

JOBS = {}
for module in (reports, quality, changes, streams):
    for name in available():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, sf):
    d = data_dir(sf)
    assert_same(JOBS[name](spark, d), duck(d), reference_sql(name))

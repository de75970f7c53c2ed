"""Every job with expected-result SQL equals that SQL's result on the same tables (sf0.01 and the dirty tables)."""

import os

import pytest

from demandcast.plans import jobs
from demandcast.plans.expected import expected_sql
from tests.compare import compare, duck

NAMES = sorted(expected_sql())


@pytest.fixture(scope="module")
def connections():
    root = os.environ["TEST_DATA_DIR"]
    return {name: (os.path.join(root, name), duck(os.path.join(root, name))) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, connections, name, folder):
    data_dir, con = connections[folder]
    problems = compare(getattr(jobs, name)(spark, data_dir), con, expected_sql()[name])
    assert not problems, problems

"""Tests that every job handles empty input tables."""

import pytest

from gridloom import plans
from tests.support import odd_tables


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", plans.jobs())
def test_job_handles_empty_input(spark, empty, name):
    expected = [("ALL", "ALL", 0, 0)] if name == "approx_distinct_cells" else []
    assert plans.jobs()[name](spark, empty).collect() == expected

"""Every analysis with a SQL statement returns exactly the rows of that SQL,
on a regular extract and on the extract with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from carelake import jobs
from carelake.plans.sql import statements

from compare import assert_same_rows, sql_result

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    result = getattr(jobs, name)(spark, data_dir).toPandas()
    assert_same_rows(result, sql_result(data_dir, STATEMENTS[name]))

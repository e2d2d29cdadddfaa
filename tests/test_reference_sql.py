"""Every query with reference SQL returns exactly the SQL's rows, on the
small tables and on the table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from passflow.plans import queries as Q
from passflow.plans.sql import reference_sql

from .compare import assert_same_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    assert_same_rows(getattr(Q, name)(spark, small_dir), small_dir, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(Q, name)(spark, odd_dir), odd_dir, reference_sql(name))

"""Every query that keeps a DuckDB statement beside its operator returns the
same rows as that statement, on the regular and on the odd data set (nulls,
repeated rows and repeated keys)."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from travel_cover import jobs, reference_sql, reference_sql_names

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), reference_sql(name))

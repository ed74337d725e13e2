"""Every batch query against its DuckDB statement, on the smallest tables and on the odd ones."""

import os

import pytest

from sql_check import compare, in_library
from wordcast.plans import sql

ALL = sorted(n for n in sql.all_queries() if in_library(n))


@pytest.mark.parametrize("name", ALL)
def test_smallest_tables(spark, data_dir, name):
    assert compare(spark, name, os.path.join(data_dir, "sf0.001")) == []

"""Every stored-dataset query that has reference SQL returns what the SQL states, on the
small dataset and on the copy full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from odflow.plans import sql_text as reference
from odflow.plans import stored

from .compare import assert_same, duckdb_over

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference.available())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    df = getattr(stored, name)(spark, root)
    assert_same(df, duckdb_over(root), reference.reference_sql(name))

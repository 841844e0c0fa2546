"""Check that every query with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from wickline import plain_sql
from wickline.catalog import named_queries

QUERIES = named_queries()
STATEMENTS = plain_sql.load_statements()


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )

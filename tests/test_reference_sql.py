"""Every query with reference SQL returns exactly the SQL's rows."""

import pytest

from hirescope.plans.sql import reference_sql, reference_sql_names
from hirescope.plans import catalog
from tests.oracle import assert_same_rows

NAMES = [n for n in reference_sql_names() if n in catalog.QUERIES]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, name):
    tables_dir = request.getfixturevalue(dataset)
    df = catalog.QUERIES[name](spark, tables_dir)
    assert_same_rows(df, tables_dir, reference_sql(name))

"""Each report with a SQL statement of its result agrees with that SQL on the same tables."""

import pytest

from funnelcast import jobs, sqlfiles
from tests.compare import duckdb_rows, same_rows


# Statements of results that only stand-in queries compute are checked through those queries.
@pytest.mark.parametrize("name", [n for n in sqlfiles.names() if hasattr(jobs, n)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, root)
    cols, want = duckdb_rows(root, sqlfiles.load(name))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    problem = same_rows(got, want)
    assert problem is None, problem

"""Every report with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import duckdb
import pytest

from revline.compare import diff_rows
from revline.plans import jobs
from revline.plans.reference_sql import REFERENCE_SQL

TABLES = ["sales_orders", "salespersons", "products", "report_cache", "order_intake"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, f"{name}_job")(spark, folder)
    cur = _duck(folder).execute(REFERENCE_SQL[name])
    assert [d[0] for d in cur.description] == df.columns
    n, spark_only, duck_only = diff_rows([tuple(r) for r in df.collect()], cur.fetchall())
    assert n == 0, (spark_only, duck_only)

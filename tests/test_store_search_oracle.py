"""Store, search and document jobs against their DuckDB reference SQL."""

import pytest

from docsift.plans import ingest_jobs as ij
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_extract_errors_match(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = sorted(r["path"] for r in ij.extract_errors(spark, tables).collect())
    want = sorted(r[0] for r in duck(tables).execute(ij.EXTRACT_ERRORS_SQL).fetchall())
    assert got == want

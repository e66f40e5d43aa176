"""Log, notice and question jobs against their DuckDB reference SQL."""

import pytest

from docsift.plans import log_jobs as lj, notice_jobs as nj
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_questions_estimate(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r["day"]: (r["entries"], r["questions"]) for r in lj.distinct_questions_daily(spark, tables).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(tables).execute(lj.DISTINCT_QUESTIONS_DAILY_SQL).fetchall()}
    assert got.keys() == want.keys()
    for day, (entries, questions) in want.items():
        assert got[day][0] == entries
        assert abs(got[day][1] - questions) <= 0.05 * questions


def test_delivery_days_ignore_session_time_zone(spark, data_root):
    tables = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = nj.notice_delivery_lag(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {r[0]: r[1] for r in duck(tables).execute(nj.NOTICE_DELIVERY_LAG_SQL).fetchall()}
    assert {r["day"]: r["notices"] for r in rows} == want

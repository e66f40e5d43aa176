"""Streams over growing folders equal one batch run, and restarts add nothing."""

import os

from docsift.operators import notices as n
from docsift.schemas import  REPORT_FILES
from docsift.sources.tables import read_table


def test_state_merge_is_order_free(spark, sf001):
    notices = n.dedupe(read_table(spark, sf001, "object_notices"))
    a, b = notices.randomSplit([0.5, 0.5], seed=3)
    merged = n.state_view(n.merge_state(n.reduce_state(n.state_terms(b)), n.reduce_state(n.state_terms(a))))
    whole = n.state_view(n.reduce_state(n.state_terms(notices)))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in whole.collect())

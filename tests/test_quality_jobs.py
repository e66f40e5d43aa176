"""Merged daily summaries against exact figures, and alarms against a plain walk through the days."""

from datetime import date, datetime, timedelta
import math
import random

import pytest

from docsift.plans import quality_jobs as qj
from docsift.plans.log_jobs import daily_quality
from docsift.sources import query_logs as ql
from docsift.sources.tables import read_table

ENTRY = ("ts timestamp_ntz, question string, hits array<struct<rank: int, source: string, chunk_index: long, "
         "score: double, chunk: string>>, answer string")


def exact_periods(entries):
    """``{(day, days): (entries, questions, scores)}`` with all scores, counted one by one."""
    days = [e[0].date() for e in entries]
    out = {}
    for n in range((max(days) - min(days)).days + 1):
        day = min(days) + timedelta(n)
        for length in qj.PERIODS:
            inside = [e for e, d in zip(entries, days) if 0 <= (day - d).days < length]
            scores = sorted(h[3] for e in inside for h in e[2] if h[0] == 1 and not math.isnan(h[3]))
            asked = {" ".join(e[1].lower().split()) for e in inside} - {""}
            out[day, length] = len(inside), len(asked), scores
    return out


def check_periods(got, want):
    assert {(r.day, r.days) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        entries, questions, scores = want[r.day, r.days]
        assert (r.entries, r.scores) == (entries, len(scores))
        assert abs(r.questions - questions) <= 0.05 * questions
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            if not scores:
                assert value is None
                continue
            place, slack = math.ceil(q * len(scores)) - 1, 0.01 * len(scores)
            assert scores[max(0, math.ceil(place - slack))] <= value <= scores[min(len(scores) - 1, int(place + slack))]


def test_periods_and_a_replaced_day(spark, tmp_path):
    dice, start = random.Random(1), datetime(2024, 2, 20, 12)
    entries = []
    for day in [*range(12), 60, 61, 160]:  # long silences between
        for i in range(dice.randint(1, 60)):
            hits = [(1, "s", i, dice.random() if i % 9 else float("nan"), "c"), (2, "s", i, 0.1, "c")][:i % 4]
            entries.append((start + timedelta(day), f"Question  {dice.randint(0, 40)}" if i % 11 else " ", hits, "a"))
    saved = qj.save_summaries(qj.summarise_days(spark.createDataFrame(entries, ENTRY)), f"{tmp_path}/days")
    check_periods(qj.merged_periods(saved).collect(), exact_periods(entries))

    again = start + timedelta(5)
    entries = [e for e in entries if e[0] != again] + [(again, "only one", [(1, "s", 0, 0.5, "c")], "a")]
    new = qj.summarise_days(spark.createDataFrame(entries[-1:], ENTRY))
    check_periods(qj.merged_periods(qj.save_summaries(new, f"{tmp_path}/days")).collect(), exact_periods(entries))


def test_periods_of_the_log(spark, sf001):
    entries = [tuple(r) for r in ql.log_entries(read_table(spark, sf001, "query_logs")).collect()]
    check_periods(qj.rolling_quality(spark, sf001).collect(), exact_periods(entries))


def test_no_entries(spark, tmp_path):
    none = qj.save_summaries(qj.summarise_days(spark.createDataFrame([], ENTRY)), f"{tmp_path}/days")
    assert qj.merged_periods(none).count() == 0


def walked(days, values, fall):
    """Alarms by the rule, one day at a time."""
    found, base, total, run = [], [], 0.0, []
    for day, v in zip(days, values):
        if len(base) < 30:
            base.append(v)
            continue
        m = sum(base) / 30
        s = max(0.001, math.sqrt(sum((b - m) ** 2 for b in base) / 29))
        total = max(0.0, total + (m - v if fall else v - m) / s - 0.5)
        run = [*run, (day, v)] if total else []
        if total > 5:
            found.append((run[0][0], day, m, sum(v for _, v in run) / len(run)))
            base, total, run = [], 0.0, []
    return found


@pytest.mark.parametrize("watch", ["fall", "rise"])
def test_alarms(spark, watch):
    dice, first = random.Random(8), date(2024, 1, 1)
    sign = -1 if watch == "fall" else 1
    series = {"steady": [0.5] * 120, "short": [0.1] * 20 + [0.9] * 5, "wrong way": [0.5] * 60 + [0.5 - sign * 0.4] * 60,
              "planted": [0.5 + dice.gauss(0, 0.01) + sign * (0.05 * (i >= 70) + 0.1 * (i >= 150)) for i in range(260)]}
    rows = [(name, first + timedelta(2 * i), v, watch) for name, vs in series.items() for i, v in enumerate(vs)]
    rows += [("steady", date(2023, 1, 1), None, watch)]
    dice.shuffle(rows)
    got = qj.series_alarms(spark.createDataFrame(rows, "series string, day date, value double, watch string")).collect()
    want = [(name, *a) for name, vs in series.items()
            for a in walked([first + timedelta(2 * i) for i in range(len(vs))], vs, watch == "fall")]
    assert [r[:3] for r in sorted(got)] == [w[:3] for w in sorted(want)] and {r.series for r in got} == {"planted"}
    for r, w in zip(sorted(got), sorted(want)):
        assert r[3:] == pytest.approx(w[3:])
    assert any(140 <= (r.raised - first).days <= 146 for r in got)  # soon after the planted change


def test_alarms_of_the_log(spark, sf001):
    daily = daily_quality(ql.log_entries(read_table(spark, sf001, "query_logs"))).orderBy("day").collect()
    want = []
    for name, column, fall in (("top1", "mean_top1", True), ("refusals", "refusal_share", False)):
        known = [(r.day, r[column]) for r in daily if r[column] is not None]
        want += [(name, *a[:2]) for a in walked(*zip(*known), fall)] if known else []
    assert sorted(r[:3] for r in qj.quality_alarms(spark, sf001).collect()) == sorted(want)

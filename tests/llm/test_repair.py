"""Conversation repair against an exhaustive search; all conversations are made up."""

import hashlib
import itertools
import random
from functools import cache

import pytest

from docsift.llm import repair
from docsift.llm.repair import cheapest_edits, edit_digests, repair_conversations, symbol


def exhaustive(turns):
    """(cost, audit) of the cheapest, ASCII-least edits of ``[(initial, must go, ends early)]``.

    Tries every list of edits with at most three insertions in a row.
    """
    legal = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    @cache
    def best(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            for role in "ua":
                if (last, role) in legal:
                    after = best(i, role, inserted + 1)
                    if after:
                        found.append((2 + after[0], "I" + after[1]))
        if i < len(turns):
            initial, gone, early = turns[i]
            choices = [("D", 3, last)]
            if not gone:
                choices += [("K", early, initial)] * ((last, initial) in legal)
                choices += [("R", 2 + early, r) for r in "ua" if (last, r) in legal]
            for edit, cost, role in choices:
                after = best(i + 1, role, 0)
                if after:
                    found.append((cost + after[0], edit + after[1]))
        return min(found, default=None)

    return best(0, "", 0)


def planned(turns):
    parts = list(cheapest_edits(bytes(symbol(*t) for t in turns)))
    return parts[0][1], "".join(p[0] for p in parts)


def test_edits_equal_an_exhaustive_search():
    dice = random.Random(3)
    kinds = list(itertools.product("suax", (False, True), (False, True)))
    cases = [c for n in range(3) for c in itertools.product(kinds, repeat=n)]
    cases += [tuple(dice.choices(kinds, k=dice.randint(3, 40))) for _ in range(300)]
    for turns in cases:
        assert planned(turns) == exhaustive(turns), turns


ROWS = [  # conv_id, turn, role, text
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 3, "assistant", "Three"), (2, 3, "assistant", "Three"),
    (3, None, "user", "late?"), (3, 5, None, None), (3, 9, "assistant", " \t"), (3, 9, "assistant", "so it ends\n"),
    (4, 0, "user", ""), (None, 0, "assistant", "Nobody's."), (None, 1, "other", "x" * 5000),
    *[(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i // 3}.") for i in range(40)],
]


def expected(rows):
    """The whole report in plain Python."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv),
                       key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        seen, signs, counts = set(), [], dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        for _, role, text in turns:
            left = text.rstrip(" \t\n\x0b\x0c\r")
            fault = ("blank" if not left else "duplicate" if (role, text) in seen
                     else "truncated" if left[-1] not in ".!?" else None)
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            signs.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        cost, audit = exhaustive(tuple(signs))
        kept, i, last = [], 0, ""
        for edit in audit:
            role, text = turns[i][1:] if edit != "I" else ("", "")
            i += edit != "I"
            if edit in "RI":
                role = "assistant" if last == "u" else "user"
            if edit != "D":
                kept.append(f"{role}:{text}")
                last = role[:1]
        numbers = [t[0] for t in turns if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(signs, signs[1:]))
        out[conv] = (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_report_and_repaired_turns(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "EDITS_ROWS", block)
    turns = spark.createDataFrame([(*r, "x", 1) for r in ROWS],
                                  "conv_id long, turn long, role string, text string, edit string, copy int")
    edits, report = repair_conversations(turns)
    digests = {r.conv_id: r[1:] for r in edit_digests(edits).collect()}
    got = {r.conv_id: (*r[1:], *digests[r.conv_id]) for r in report.collect()}
    assert got == expected(ROWS)


def test_no_conversations(spark):
    edits, report = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert edits.count() == report.count() == edit_digests(edits).count() == 0

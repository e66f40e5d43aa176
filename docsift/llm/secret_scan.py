"""Secret search through a trigram inverted index.

Each rule is a regular expression with a Boolean trigram query: an OR of
ANDs of three-byte strings that every match must contain. The query is
derived from the words that the expression spells out. Texts are indexed in
segments of a few megabytes, each with a postings list for every trigram
that some rule needs. A rule's candidates are the texts left after
intersecting and uniting postings; only those are searched with the
expression. A rule without mandatory trigrams searches every text.

Segments never cross a task, so the search has no shuffle and a lost
executor costs only its own segments.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docsift.llm.common import prepare, slices

@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches from left to right; those shorter than
    ``minimum`` characters in ``group`` are dropped after matching."""

    kind: str
    pattern: str
    group: int = 0
    minimum: int = 0


#: Rules that decide the base counts, in the order used for ties.
BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)

#: Further credentials with a fixed public prefix.
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

#: Alternatives that a trigram query may hold before it is cut back to fewer.
MOST_ALTERNATIVES = 64


def _spellings(items) -> list[list[str]]:
    """One list of fragments for each way through the alternatives of a parsed expression.

    A fragment is text that stands unbroken in every match of that way.
    """
    ways: list[list[str]] = [[""]]

    def joined(more: list[list[str]]) -> None:
        nonlocal ways
        both = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in more]
        ways = both if len(both) <= MOST_ALTERNATIVES else [[*a, ""] for a in ways]

    for op, value in items:
        if op is ops.LITERAL:
            joined([[chr(value)]])
        elif op is ops.SUBPATTERN:
            joined(_spellings(value[-1]))
        elif op is ops.BRANCH:
            joined([way for branch in value[1] for way in _spellings(branch)])
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value) and len(value) <= 8:
            joined([[chr(v)] for _, v in value])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] == 0 and value[1] == 1:
            joined([[""], *_spellings(value[2])])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] >= 1:
            joined([[*way, ""] for way in _spellings(value[2])])
        elif op is not ops.AT:
            joined([["", ""]])
    return ways


def trigram_query(pattern: str) -> list[frozenset[bytes]]:
    """An OR of ANDs of lower-case trigrams that every match contains.

    An empty list means that the expression has a way to match without any
    mandatory trigram, so all texts must be searched.
    """
    query = set()
    for way in _spellings(parser.parse(pattern)):
        grams = set()
        for fragment in way:
            raw = fragment.encode().lower()
            grams |= {raw[i:i + 3] for i in range(len(raw) - 2)}
        if not grams:
            return []
        query.add(frozenset(grams))
    return sorted((q for q in query if not any(o < q for o in query)), key=sorted)


def segment_postings(texts: list[bytes], grams: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram, the sorted numbers of the texts that hold it in either case."""
    joined = np.frombuffer(b"\n\n".join(texts), np.uint8)
    upper = (joined >= 65) & (joined <= 90)
    low = (joined | (upper.astype(np.uint8) << 5)).astype(np.uint32)
    starts = np.cumsum([0] + [len(t) + 2 for t in texts])
    number = np.zeros(1 << 24, np.uint8) if len(grams) < 256 else np.zeros(1 << 24, np.uint16)
    for i, gram in enumerate(grams, 1):
        number[gram[0] << 16 | gram[1] << 8 | gram[2]] = i
    codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:] if len(low) > 2 else np.empty(0, np.uint32)
    found = number[codes]
    at = np.flatnonzero(found)
    which, where = found[at], np.searchsorted(starts, at, "right") - 1
    return {gram: np.unique(where[which == i]) for i, gram in enumerate(grams, 1)}


def candidates(query: list[frozenset[bytes]], postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """The numbers of the texts that may match; all ``n`` when the query is empty."""
    if not query:
        return np.arange(n)
    found = []
    for grams in query:
        lists = sorted((postings[g] for g in grams), key=len)
        left = lists[0]
        for other in lists[1:]:
            left = np.intersect1d(left, other, assume_unique=True)
        found.append(left)
    return np.unique(np.concatenate(found))


def rule_matches(rule: Rule, text: str, search: re.Pattern) -> list[tuple[int, int]]:
    """Start and end, in characters, of the rule's matches."""
    return [m.span() for m in search.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.minimum]


def _searcher(rule: Rule) -> re.Pattern:
    # A whole run of one character class matches the same spans with its
    # minimum length written into the expression, and skips short runs faster.
    if rule.group == 0 and rule.minimum and re.fullmatch(r"\[[^\]]+\]\+", rule.pattern):
        return re.compile(f"{rule.pattern[:-1]}{{{rule.minimum},}}")
    return re.compile(rule.pattern)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each input row: its key, the ``keep`` columns and its matches.

    ``found`` is an array of (kind, start, end) in characters, the end not
    included, sorted by start and then by the order of ``rules``. Null and
    empty texts have no matches. Repeated rows give repeated results. Other
    columns of ``docs`` are not read.
    """
    prepare(docs.sparkSession)
    rows = docs.select(key, *keep, docs[text].alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
                       + ["found array<struct<kind:string,start:bigint,end:bigint>>"])
    return rows.mapInArrow(_scanner(rules), schema)


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by its kind in brackets; null texts stay null."""
    prepare(docs.sparkSession)
    others = [c for c in docs.columns if c != text]
    rows = docs.select(*others, text)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_scanner(rules, text), schema).select(docs.columns)


def _scanner(rules: tuple[Rule, ...],
             redacted: str | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the last column, a text, by its matches as ``found``, or the column ``redacted`` by its redacted text."""
    text = redacted or "_text"
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(r.pattern) for r in rules]
        searches = [_searcher(r) for r in rules]
        grams = sorted({g for q in queries for way in q for g in way})
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            postings = segment_postings([t.encode() for t in texts], grams)
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for order, (rule, query, search) in enumerate(zip(rules, queries, searches)):
                for i in candidates(query, postings, len(texts)).tolist():
                    found[i] += [(a, order, b) for a, b in rule_matches(rule, texts[i], search)]
            out = [[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(f)] for f in found]
            found_ = pa.array(out, found_type)
            if redacted:
                found_ = pa.array([redact(t, f) if f else t
                                   for t, f in zip(batch.column(text).to_pylist(), out)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found_],
                                             [*batch.schema.names[:-1], redacted or "found"])

    return scan


def redact(text: str, found: list, mark: str = "[{}]") -> str:
    """``text`` with each stretch covered by matches replaced by the first match's kind."""
    out, last = [], 0
    for m in found:
        if m["end"] <= last:
            continue
        if m["start"] >= last:
            out += [text[last:m["start"]], mark.format(m["kind"])]
        last = m["end"]
    return "".join([*out, text[last:]])

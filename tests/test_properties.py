"""Property checks against a plain-Python model, and plan shape checks."""

import re

from hypothesis import given, settings, strategies as st

from docsift.operators import documents as docs_ops, quality
from docsift.operators.search import searchable_questions, searchable_store, top_k
from docsift.plans import chunk_jobs
from docsift.sources.tables import read_table

PIECES = ["word", "Net", "y-o-y", "ab-cd", "71-rpA", "10-year", "２０-Apr", "2024", "1,234.5", "²", "२०",
          "café", " ", "　", " ", "\t", "\r\n", "\u001c", "​", " ", "  ", "-", "Q1-FY"]


def model_clean(text: str) -> str:
    return " ".join(re.sub(r"\d{2}-[a-zA-Z]{3}", "", text).split())


def model_reason(chunk: str, min_words: int):
    if chunk and sum(c.isdigit() for c in chunk) / len(chunk) > 0.2:
        return "digits"
    words = chunk.split()
    if len(words) < min_words:
        return "short"
    if sum(1 for w in words if "-" in w and len(w) <= 6) / len(words) > 0.3:
        return "hyphens"
    return None


texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=400).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=6))
def test_clean_chunk_and_gate_match_python_model(spark, docs):
    df = spark.createDataFrame([(f"d{i}", t, 1) for i, t in enumerate(docs)], "source string, text string, pages int")
    chunks = docs_ops.chunk_documents(df, min_words=None).collect()
    labelled = {(r["source"], r["chunk_index"]): r["reason"] for r in
                quality.with_reject_reason(docs_ops.chunk_documents(df, min_words=None), 20).collect()}
    for i, text in enumerate(docs):
        words = model_clean(text).split()
        want = [" ".join(words[j:j + 100]) for j in range(0, len(words), 100)]
        got = sorted((r for r in chunks if r["source"] == f"d{i}"), key=lambda r: r["chunk_index"])
        assert [r["chunk"] for r in got] == want
        assert [r["chunk_length"] for r in got] == [len(c.split()) for c in want]
        for j, c in enumerate(want):
            assert labelled[(f"d{i}", j)] == model_reason(c, 20)


def _has_python_stage(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                                         "FlatMapGroupsInPandas"))


def test_text_jobs_stay_in_the_jvm(spark, sf001):
    assert not _has_python_stage(chunk_jobs.quality_gate(spark, sf001))
    assert not _has_python_stage(chunk_jobs.read_chunks_jsonl(spark, sf001))
    docs = read_table(spark, sf001, "doc_texts")
    assert not _has_python_stage(docs_ops.chunk_documents(docs))


def test_top_k_uses_window_group_limit(spark, sf001):
    hits = top_k(searchable_store(read_table(spark, sf001, "chunk_vectors")),
                 searchable_questions(read_table(spark, sf001, "questions")), k=10)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _brute_top_k(store_rows, question, k):
    def dot(a, b):
        acc = 0.0
        for x, y in zip(a, b):
            acc += x * y
        return acc

    qn = dot(question, question) ** 0.5
    scored = []
    for doc_id, source, idx, text, vec in set(store_rows):
        if all(x == 0 for x in vec):
            continue
        score = max(-1.0, min(1.0, dot(vec, question) / ((dot(vec, vec) ** 0.5) * qn)))
        scored.append((-score, source, idx, doc_id, text))
    scored.sort()
    return [(s[3], s[1], s[2], s[4], -s[0]) for s in scored[:k]]


vectors = st.lists(st.integers(-3, 3), min_size=4, max_size=4)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 5), vectors, st.sampled_from([1, 2])),
                min_size=1, max_size=40),
       vectors.filter(lambda v: any(v)), st.integers(1, 5))
def test_search_matches_brute_force(spark, rows, question, parts):
    store_rows = [(f"{s}_{i}", s, i, f"t{i}", tuple(float(x * scale) for x in v)) for s, i, v, scale in rows]
    df = spark.createDataFrame([(d, s, i, t, list(v)) for d, s, i, t, v in store_rows],
                               "doc_id string, source string, chunk_index long, chunk_text string, "
                               "embedding array<float>").repartition(parts)
    q = spark.createDataFrame([(1, [float(x) for x in question])], "query_id long, embedding array<float>")
    got = top_k(searchable_store(df, dimension=4), searchable_questions(q, dimension=4), k=6, dimension=4)
    got = [(r["doc_id"], r["source"], r["chunk_index"], r["chunk_text"], r["score"])
           for r in got.orderBy("rank").collect()]
    assert got == _brute_top_k(store_rows, [float(x) for x in question], 6)

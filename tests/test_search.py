"""Exact cosine search: scores, ranking, ties and bad vectors."""

import math

import numpy as np

from docsift.operators import search


def _store(spark, rows):
    return spark.createDataFrame(
        [(f"id-{k}", "src", i, k, v) for i, (k, v) in enumerate(rows)],
        "doc_id string, source string, chunk_index long, chunk_text string, embedding array<float>")


def test_ranking_ties_and_zero_vectors(spark):
    rows = [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [3.0, 4.0]), ("d", [0.0, 1.0]),
            ("e", [-1.0, 0.0]), ("z", [0.0, 0.0])]
    store = search.searchable_store(_store(spark, rows), dimension=2)
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    q = search.searchable_questions(q, dimension=2)
    hits = search.top_k(store, q, k=10, dimension=2).orderBy("rank").collect()
    assert [h["chunk_text"] for h in hits] == ["a", "b", "c", "d", "e"]
    assert [round(h["score"], 12) for h in hits] == [1.0, 1.0, 0.6, 0.0, -1.0]
    dist = search.top_k(store, q, k=10, metric="distance", dimension=2).orderBy("rank").collect()
    assert [round(h["distance"], 12) for h in dist] == [0.0, 0.0, 0.4, 1.0, 2.0]


def test_identical_vectors_tie_exactly_across_partitions(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((300, 8)).astype(np.float32)
    rows = [(f"k{i:03d}", base[i % 50].tolist()) for i in range(300)]
    store = search.searchable_store(_store(spark, rows), dimension=8).repartition(5)
    qs = spark.createDataFrame([(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(20)],
                               "query_id long, embedding array<float>")
    qs = search.searchable_questions(qs, dimension=8)
    hits = search.top_k(store, qs, k=12, dimension=8).collect()
    by_q = {}
    for h in hits:
        by_q.setdefault(h["query_id"], []).append(h)
    for qid, hs in by_q.items():
        hs.sort(key=lambda h: h["rank"])
        scores = [h["score"] for h in hs]
        assert scores == sorted(scores, reverse=True)
        for a, b in zip(hs, hs[1:]):
            if a["score"] == b["score"]:
                assert (a["source"], a["chunk_index"]) < (b["source"], b["chunk_index"])


def test_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.standard_normal((200, 64)).astype(np.float32)
    rows = [(f"t{i}", vecs[i].tolist()) for i in range(200)]
    store = search.searchable_store(_store(spark, rows))
    qv = rng.standard_normal((7, 64)).astype(np.float32)
    qs = search.searchable_questions(spark.createDataFrame(
        [(i, qv[i].tolist()) for i in range(7)], "query_id long, embedding array<float>"))
    got = search.top_k(store, qs, k=10).collect()
    a = vecs.astype(np.float64)
    for i in range(7):
        q = qv[i].astype(np.float64)
        sims = a @ q / (np.linalg.norm(a, axis=1) * np.linalg.norm(q))
        best = np.argsort(-sims, kind="stable")[:10]
        mine = sorted((h for h in got if h["query_id"] == i), key=lambda h: h["rank"])
        assert [h["chunk_index"] for h in mine] == best.tolist()
        for h, j in zip(mine, best):
            assert math.isclose(h["score"], sims[j], rel_tol=0, abs_tol=1e-12)


def test_all_scores_pairs(spark):
    rows = [("a", [1.0, 0.0]), ("c", [3.0, 4.0])]
    store = search.searchable_store(_store(spark, rows), dimension=2)
    q = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "query_id long, embedding array<float>")
    out = search.all_scores(store, search.searchable_questions(q, dimension=2), dimension=2)
    got = {(r["query_id"], r["chunk_index"]): round(r["score"], 12) for r in out.collect()}
    assert got == {(1, 0): 1.0, (1, 1): 0.6, (2, 0): 0.0, (2, 1): 0.8}


def test_many_small_blocks_match_one(spark):
    rng = np.random.default_rng(11)
    vecs = rng.standard_normal((120, 64)).astype(np.float32)
    store = search.searchable_store(_store(spark, [(f"t{i}", vecs[i].tolist()) for i in range(120)]))
    qs = search.searchable_questions(spark.createDataFrame(
        [(i, rng.standard_normal(64).astype(np.float32).tolist()) for i in range(9)],
        "query_id long, embedding array<float>"))
    a = search.top_k(store, qs, k=5).orderBy("query_id", "rank").collect()
    b = search.top_k(store, qs, k=5, block_bytes=2048).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["chunk_index"], r["score"]) for r in a] == \
        [(r["query_id"], r["chunk_index"], r["score"]) for r in b]


def test_running_merge_equals_one_batch(spark):
    rng = np.random.default_rng(5)
    vecs = rng.standard_normal((3000, 64)).astype(np.float32)
    rows = [(f"t{i % 700}", vecs[i % 2500].tolist()) for i in range(3000)]
    store = search.searchable_store(_store(spark, rows)).coalesce(1)
    qs = search.searchable_questions(spark.createDataFrame(
        [(i, rng.standard_normal(64).astype(np.float32).tolist()) for i in range(13)],
        "query_id long, embedding array<float>"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        small = search.top_k(store, qs, k=10).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    big = search.top_k(store, qs, k=10).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in big]


def test_all_scores_of_small_blocks_match_one(spark):
    rng = np.random.default_rng(21)
    vecs = rng.standard_normal((50, 64)).astype(np.float32)
    store = search.searchable_store(_store(spark, [(f"t{i}", vecs[i].tolist()) for i in range(50)]))
    qs = search.searchable_questions(spark.createDataFrame(
        [(i, rng.standard_normal(64).astype(np.float32).tolist()) for i in range(5)],
        "query_id long, embedding array<float>"))
    a = sorted(tuple(r) for r in search.all_scores(store, qs).collect())
    b = sorted(tuple(r) for r in search.all_scores(store, qs, block_bytes=2048).collect())
    assert a == b and len(a) == 250


def test_ties_on_all_keys_break_by_text_across_blocks(spark):
    rows = [("d", "s", 0, f"text {i:02}", [1.0, 0.0]) for i in range(30)]
    store = spark.createDataFrame(
        rows, "doc_id string, source string, chunk_index long, chunk_text string, embedding array<double>")
    questions = spark.createDataFrame([(1, [2.0, 0.0])], "query_id long, embedding array<double>")
    hits = search.top_k(store.repartition(6), questions, k=4, dimension=2, block_bytes=32).orderBy("rank").collect()
    assert [(r["rank"], r["chunk_text"], r["score"]) for r in hits] == [
        (i + 1, f"text {i:02}", 1.0) for i in range(4)]


def test_empty_store_or_questions_give_no_hits(spark):
    store = search.searchable_store(_store(spark, [("t", [1.0, 0.0])]), dimension=2)
    questions = spark.createDataFrame([(1, [2.0, 0.0])], "query_id long, embedding array<double>")
    assert search.top_k(store.where("false"), questions, dimension=2).count() == 0
    assert search.top_k(store, questions.where("false"), dimension=2).count() == 0


def test_questions_in_many_partitions_share_a_block(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.standard_normal(64).tolist()) for i in range(400)]
    questions = spark.createDataFrame(vectors, "query_id long, embedding array<double>").repartition(40)
    store = search.searchable_store(_store(spark, [(f"t{i}", v) for i, v in vectors]), distinct=False).coalesce(1)
    assert search.vector_pairs(store, questions).count() == 1


def test_scores_that_single_precision_cannot_tell_apart(spark):
    angles = [1e-5 * ((37 * i) % 101) for i in range(101)]
    store = spark.createDataFrame([(f"d{i}", "s", i, "t", [math.cos(a), math.sin(a)]) for i, a in enumerate(angles)],
                                  "doc_id string, source string, chunk_index long, chunk_text string, "
                                  "embedding array<double>")
    questions = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<double>")
    hits = search.top_k(store, questions, k=7, dimension=2, block_bytes=160).orderBy("rank").collect()
    assert [h.chunk_index for h in hits] == sorted(range(101), key=lambda i: angles[i])[:7]


def test_equal_questions_are_searched_once(spark, monkeypatch):
    searched = []
    blocks = search.vector_pairs
    monkeypatch.setattr(search, "vector_pairs", lambda store, asked, *a: searched.append(asked.count()) or blocks(
        store, asked, *a))
    store = search.searchable_store(_store(spark, [("t", [1.0, 0.0]), ("u", [0.0, 1.0])]), dimension=2)
    questions = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(20)], "query_id long, embedding array<double>")
    hits = search.top_k(store, questions, 1, dimension=2).collect()
    assert searched == [2]
    assert sorted((h.query_id, h.rank) for h in hits) == [(i, 1) for i in range(20)]


def test_a_task_can_hold_the_hits_of_its_questions():
    assert search.task_questions(10, 4096) == 4096
    assert 100 * search.task_questions(100, 4096) <= search.HELD_HITS
    assert search.task_questions(10 ** 9, 4096) == 1


def test_blocks_are_compared_in_parts_that_fit_a_cache():
    rng = np.random.default_rng(5)
    scores, widths = rng.random((7, 1003)).astype(np.float32), []

    def near(part):
        widths.append(scores[:, part].shape[1])
        return scores[:, part]

    tenth = np.sort(scores, axis=1)[:, -10].astype(np.float64)
    asked, found = search._candidates(near, 1003, tenth, 10, 1e-6)
    assert max(widths) <= search.CACHED_ROWS and sum(widths) == 1003
    best = np.nonzero(scores >= (tenth - 1e-6)[:, None].astype(np.float32))
    assert asked.tolist() == best[0].tolist() and found.tolist() == best[1].tolist()

"""Corpus operators against brute-force versions and exact round trips, odd rows included."""

import hashlib
import itertools
import random
import re
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.llm import (chat, contamination, cover_tree, jaccard_join, language, main_text, packing, repeated_bytes,
                         secret_scan, warc)
from docsift.llm.queries import vocabulary_path
from docsift.sources.tables import read_table

DICE = random.Random(7)
VOCABULARY = ["".join(DICE.choices("abcdefghij", k=DICE.randint(2, 9))) for _ in range(4000)]


def prose(n):
    return " ".join(DICE.choices(VOCABULARY, k=n))


def changed(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose, copies, near copies, shared passages and odd rows."""
    base, shared = [prose(150) for _ in range(12)], prose(90)
    rows = base + [base[0]] * 3 + [changed(base[1], 70), changed(base[1], 60), changed(base[2], 4)]
    rows += [f"{prose(40)}\n{shared} {prose(30)}" for _ in range(4)]
    return rows + [None, "", "  ", "!!!", "!!!", "one two", "One, two!", "é" * 500, "ab" * 700, prose(9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns named like results."""
    rows = [(i, t, "x", 1, 2.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, class_id string, length int, found double").cache()


def test_near_duplicates(docs, texts):
    grams = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        grams.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else {t} if t else set())
    root, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(grams):
        for j, b in enumerate(grams[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = sorted(map(tuple, jaccard_join.near_duplicates(docs).collect()))
    assert got == [(i, root[i], links[i]) for i in range(len(texts))]
    assert sum(links) > 10


def test_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 4)
    words = prose(200).split()
    rows = [(i, " ".join(words[:i] + [f"own{i}"] + words[i:])) for i in range(30)]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 29)}


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeated_bytes(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(repeated_bytes, "HOT_STRETCHES", hot)
    monkeypatch.setattr(repeated_bytes, "STEP_BYTES", 10_000)
    length, seen = 100, defaultdict(int)
    raw = [(t or "").encode() for t in texts]
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] += 1
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(docs, length=length).collect()}
    for i, b in enumerate(raw):
        cut = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            if seen[b[s:s + length]] > 1:
                cut[s:s + length] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(b, np.uint8)[~cut])
        assert sum(s.end - s.start for s in got[i].removed) == cut.sum() and got[i].n_bytes == len(b)


def test_a_step_of_repeated_bytes_needs_little_memory():
    text = prose(1 + repeated_bytes.STEP_BYTES // 6).encode()[:repeated_bytes.STEP_BYTES]
    tracemalloc.start()
    repeated_bytes.sampled_suffixes([text], 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_overlaps(spark, texts):
    item, short = texts[3].split()[20:60], "seven words that nobody else has written"
    rows = [(1, " ".join(item)), (2, short), (3, None), (4, "too few words")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    docs = [(1, texts[3]), (2, f"{prose(50)} {changed(' '.join(item), 9)}. {prose(5)}"), (3, prose(300)),
            (4, f"So {short.upper()}!"), (5, None), (6, ""), (7, "too few words"), (8, changed(" ".join(item), 2))]
    found = contamination.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (4, 2), (7, 4)}
    assert [(r.start, r.length, r.equal) for r in found if r.doc_id == 1] == [(20, 40, 40)]
    assert contamination.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                                       items.limit(0)).count() == 0


@pytest.mark.parametrize("size, changes", [(16, 1), (16, 2), (16, 3), (15, 3), (12, 2), (20, 4), (5, 1), (6, 1), (8, 1),
                                           (9, 1), (10, 2), (11, 2)])
def test_overlaps_wherever_words_changed(size, changes):
    item = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    seeds = contamination.Seeds([item])
    for places in itertools.combinations(range(size), changes):
        doc = np.concatenate([np.arange(30, dtype=np.uint64), item, np.arange(30, dtype=np.uint64)])
        doc[30 + np.array(places)] = 7
        assert [o[3] for o in seeds.overlaps(doc)] == [size - changes], places


def test_every_stretch_of_an_item_counts():
    equal = np.repeat([True, False, True, False, True], [20, 30, 14, 30, 12])
    assert sorted(contamination.matching_stretches(equal, 13)) == [(0, 20, 20), (50, 64, 14)]


def test_secrets(spark):
    # Made-up credentials.
    texts = ['Password: "hunter22" api_key=abc secret = token = abcdefgh', "AKIA" + "B2" * 8 + " AKIASHORT",
             "x" + "0123456789abcdef" * 2 + "Ken TOKEN=abcdefgh é token=é", None, "", "é" * 9 + "PASSWD='a+b/c=d'",
             "-----BEGIN RSA PRIVATE KEY-----"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(m) for m in r.found] for r in secret_scan.find_secrets(docs).collect()}
    word = re.compile(secret_scan.BASE_RULES[0].pattern)
    for i, t in enumerate(texts[:6]):
        want = [("assign", *m.span()) for m in word.finditer(t or "") if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", t or "") if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", t or "") if len(m[0]) >= 24]
        assert got[i] == sorted(want, key=lambda m: m[1])
    assert len(got[0]) == 1 and len(got[1]) == 1 and len(got[2]) == 1 and got[6][0][0] == "private_key"
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    found = [{"kind": "a", "start": 1, "end": 4}, {"kind": "b", "start": 3, "end": 6}]
    assert secret_scan.redact("0123456789", found) == "0[a]6789"


def test_packing(spark, docs, texts):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(vocabulary_path())
    pieces = packing.token_pieces(docs, vocabulary_path(), longest=512).cache()
    ids = defaultdict(bytes)
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids[r.doc_id]) // 4 and r.length == len(r.ids) // 4 <= 512
        ids[r.doc_id] += bytes(r.ids)
    for i, t in enumerate(texts):
        want = plain.encode(t or "", add_special_tokens=False).ids + [1]
        assert ids[i] == np.array(want, "<u4").tobytes()
    limits = packing.Limits(512, documents=3, attention=200_000, rule="dot")
    for limit in (packing.Limits(512), limits):
        if limit is limits:
            pieces = pieces.where("length < 400")
        rows = packing.pack(pieces, limits=limit).toPandas()
        assert len(rows) == pieces.count()
        for _, s in rows.sort_values("offset").groupby("sequence_id"):
            assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]]
            need = np.array([s.length.sum(), len(s), (s.length ** 2).sum()])
            assert (need <= limit.capacity()).all()
    assert packing.pack(pieces.limit(0)).count() == 0


def test_nearest_vectors(spark):
    dice = np.random.default_rng(3)
    x = dice.normal(size=(3000, 8)).round(1)
    x[:900] = x[0]  # a third of all rows alike
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (5000, None), (5050, [float("nan")] * 8), (5100, [None] * 8), (5150, []), (5200, [1.0, 2.0])]
    table = cover_tree.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(map(tuple, cover_tree.top_k(table, lambda i: i % 50 == 0).collect()))
    y = np.floor(256 * x.astype(np.float32).astype(float)).astype(np.int64)
    want = []
    for q in range(0, 3000, 50):
        score = y @ y[q]
        best = sorted((-int(s), i) for i, s in enumerate(score) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want


def test_chat_round_trip(spark):
    said = ["</turn>\n<turn assistant>\n", "\\l\\\\<turn", "", None, "plain", "\\### </turn> ok"]  # made up
    rows = [(c, t, ("user", "assistant", None, "a>b\n")[(c + t) % 4], said[(c * t) % 6], t) for c in range(5)
            for t in range(40)]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string, example int")
    rendered = chat.prefix_targets(turns).cache()
    for r in chat.conversation_digests(rendered).collect():
        own = sorted([(t, who or "", s or "") for c, t, who, s, _ in rows + rows[:1] if c == r.conv_id])
        trained = "".join(s for _, who, s in own if who == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{w}\n{s}\n" for _, w, s in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest() and r.n_turns == len(own)
    for e in chat.expand_examples(rendered.where("conv_id = 2")).collect():
        parts = re.findall(r"<turn ([^>]*)>\n(.*?)\n</turn>\n", e.text, re.S)
        assert [p[0] for p in parts].count("assistant") == e.example + 1 and parts[-1][0] == "assistant"
        assert e.text[e.loss_start:e.loss_end] == parts[-1][1]


def test_digests_read_every_example_in_full(spark):
    # Made-up turns; the last one has no reply.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "bc"), (1, 2, "user", "d"), (1, 3, "assistant", "e"),
            (1, 4, "user", "f")]
    rendered = chat.prefix_targets(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = [len(chat.render(who, said)[0]) for _, _, who, said in rows]
    texts = {r.example: r.text for r in chat.expand_examples(rendered, rest=True).collect()}
    assert {e: len(t) for e, t in texts.items()} == {0: sum(turns[:2]), 1: sum(turns[:4]), None: sum(turns)}
    found = chat.conversation_digests(rendered).first()
    assert (found.n_turns, found.n_examples, found.loss_chars) == (5, 2, 3)
    assert found.formatted_chars == sum(map(len, texts.values()))


def test_main_text(spark):
    page = """<html lang=en><head><title>No</title></head><body><header><h1>Site</h1></header><ul class="top-menu">
      <li><a href=x>Home</a></ul><div class=story><h2>Title &amp; more</h2><p>First, with <b>bold</b>, and&nbsp;a
      <a href=y>link</a>.<p>Second &lt;p&gt;.</p><div class="cookie-notice"><p>We, too, use, cookies, here.</div>
      <p>Third</p></div><section id="comments"><p>Nice, great, long, comment, from, a, reader.</p></section>
      <aside>Side</aside><form>Sign up</form><script>if (a < b) "</p>"</script><footer>Foot</footer></body></html>"""
    assert main_text.main_text(page) == "Title & more\nFirst, with bold, and a link.\nSecond <p>.\nThird"
    odd = spark.createDataFrame([(1, None, "u"), (2, "", None), (3, "<p", "u"), (4, "<div>" * 5000 + "deep", "u")],
                                "page_id long, html string, url string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(odd).collect()}
    assert got == {1: "", 2: "", 3: "<p", 4: "deep"}


@pytest.mark.parametrize("script", ["for(i=0;i<n;i++){a(i)}", "if(i<n)b='", "<!-- i<n", "a='<p class=\"'"])
def test_text_after_a_script_is_kept(script):
    page = f"<html><body><script>{script}</script><article><p>Told, in full.</p></article><SCRIPT>{script}</SCRIPT >" \
           "<p>End</p></body></html>"
    assert main_text.main_text(page) == "Told, in full."
    assert main_text.whole_text(page) == "Told, in full.\nEnd"


def test_quotes_open_a_value_only_after_an_equals_sign():
    read = main_text.whole_text
    assert read("<p title=it's>Three, four.</p><p>Don't, stop, here.</p>") == "Three, four.\nDon't, stop, here."
    assert read('<p title="5" tall">High, and wide.</p>') == "High, and wide."
    assert read('<p title = "a > b" x=\'>\'>One.</p><p title="open>Two.</p>') == "One.\nTwo."
    assert main_text.main_text('<div title=" class=ads "><p>Kept, whole.</p></div>') == "Kept, whole."


@pytest.mark.parametrize("piece", ["<a ", "<p title=\"x\"", "<a b=\">\" ", "<![CDATA[ ", "<!-- ", "</script", "<script>x</script ", "= ", "<p x='"])
def test_long_unclosed_markup_takes_little_time(piece):
    page = "<p>Told.</p>" + piece * (1_000_000 // len(piece))
    began = time.process_time()
    assert main_text.whole_text(page).startswith("Told.")
    assert time.process_time() - began < 5  # time that grew with the square would take hours


def test_derived_records(spark):
    html = "<html><body><p>Grüße</p></body></html>".encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Kept: yes\r\n\r\n" + html
    source = warc.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Date", "d"),
                                ("WARC-Target-URI", "http://a.example/"), ("WARC-Payload-Digest", "sha1:X")], block)
    other = warc.write_record([("WARC-Type", "request")], b"GET /")
    rows = [(1, source), (2, source[:-40]), (3, None), (4, other), (5, source)]
    made = warc.build_derivatives(spark.createDataFrame(rows, "n int, record binary").select(
        "n", F.col("record")).withColumnRenamed("record", "raw"), "raw", keep=("n",)).collect()
    assert [(r.n, r.record_type) for r in sorted(made, key=lambda r: r.n)] == [
        (1, "metadata"), (1, "conversion"), (2, "unreadable"), (3, "unreadable"), (5, "metadata"), (5, "conversion")]
    kinds = {r.record_type: warc.parse_record(bytes(r.record)) for r in made if r.n == 1}
    assert kinds["conversion"].block.decode() == "Grüße"
    assert b"X-Kept: yes" in kinds["metadata"].block and b"sha1:X" in kinds["metadata"].block
    for r in kinds.values():
        assert r.get("WARC-Refers-To") == "<urn:uuid:1>" and r.get("WARC-Block-Digest") == warc.digest(r.block)
    assert kinds["metadata"].get("WARC-Concurrent-To") == kinds["conversion"].get("WARC-Record-ID")


def test_languages_of_held_out_texts(spark, sf001):
    table = read_table(spark, sf001, "documents").where("length(text) > 100")
    even, odd = table.where("doc_id % 2 = 0"), table.where("doc_id % 2 = 1")
    found = language.identify(odd, language.labelled_sample(even), "text", keep=("doc_id", "lang"))
    right, n = found.agg(F.avg((F.col("lang") == F.col("language")).cast("int")), F.count("*")).first()
    assert right > 0.98 and n == odd.count()


def test_every_label_is_sampled(spark):
    rows = spark.range(5_000_000).select(F.col("id").alias("doc_id"), F.lit("the cat").alias("text"),
                                         F.when(F.col("id") < 3, "de").otherwise("en").alias("lang"))
    found = [name for name, _ in language.labelled_sample(rows, each=4)]
    assert found.count("de") == 3 and 1 <= found.count("en") <= 12
    alike = rows.limit(1000).withColumn("doc_id", F.lit(1)).withColumn("lang", F.lit("en"))
    with pytest.raises(ValueError, match="en"):
        language.labelled_sample(alike, each=1)


def test_language_evidence(spark):
    samples = [("en", "the cat and the dog " * 20), ("de", "der hund und die katze " * 20)]
    rows = [(i, "ok ok", "de", "http://a.example.de/") for i in range(30)] + [
        (90, "the dog and the cat", None, None), (91, None, "de", "http://a.example.de/"), (92, "123 !!", "en", "x"),
        (93, "добрый день " * 90, None, None)]
    rows += [(100 + i, "der hund und die katze", "de", "http://a.example.de/") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, text string, declared string, url string")
    got = {r.page_id: r.language for r in language.identify(
        pages, samples, "text", F.col("declared"), keep=("page_id",), **language.page_address("url")).collect()}
    assert got[0] == "de" and got[90] == "en" and [got[i] for i in (91, 92, 93)] == ["und"] * 3
    assert len(got) == len(rows)


def test_redacted_tables_keep_their_columns(spark):
    # Made-up credential.
    rows = [(1, 'token="abcdef123456"', "f", "t"), (2, None, None, None), (3, "", "f", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, _text string")
    got = secret_scan.redact_secrets(docs)
    assert got.columns == docs.columns
    kept = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert kept[2] == (None, None, None) and kept[3] == ("", "f", "t")
    assert "abcdef123456" not in kept[1][0] and kept[1][1:] == ("f", "t")


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline
    clean = [prose(200) for _ in range(20)]
    leak = prose(40)
    rows = clean + [clean[0], changed(clean[1], 90), f"{prose(50)} {leak}", None, "", clean[2] + ' token="abcdef123456"']
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(20))


def test_pipeline_keeps_documents_without_labels(spark, tmp_path):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, prose(60), None, "s", 0) for i in range(20)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.known_language(spark, docs, str(tmp_path)).count() == 20
    none = docs.where("false")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, none, str(tmp_path)).count() == 0

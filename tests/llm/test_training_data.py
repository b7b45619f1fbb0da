"""Training-data operators on small rows: brute force, round trips, and nulls, ties, repeats and clashing names."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolens.llm import chat, language, linededup, mixing, neardup, packing, pages, quality, substrings, topk

SPACE = " \t\n\x0b\f\r"
# Made-up texts: copies, near copies, short, empty and missing ones.
BASE = " ".join(f"word{i * 7 % 101}" for i in range(120))
TEXTS = [BASE, BASE, BASE.replace("word7 ", "other "), BASE.upper(), "A shared line of some length\nown one", "a shared line of some length \nown two",
         "  A SHARED line of some length\nown three", "short", "", None, "a b c a b c a b c\n\n x", "é" * 900, BASE + " é\r\n" + BASE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string, size int").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packing_gives_back_every_token_once(docs, empty, ranks):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, ranks, length=64).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == reference.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence, parts in by_sequence.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 64 or sequence == max(by_sequence)
    assert packing.pack(empty, ranks).count() == 0


def test_lines_held_by_three_documents_stay_in_the_last(docs, empty):
    got = {r.doc_id: r for r in linededup.drop_common_lines(docs).collect()}
    assert [got[i].text for i in (4, 5, 6)] == ["own one", "own two", "  A SHARED line of some length\nown three"]
    assert [(got[9].text, got[9].n_lines, got[9].n_dropped), got[0].kept] == [("", 1, 0), "clash"]
    assert linededup.drop_common_lines(empty).count() == 0


def lines_by_brute_force(rows, min_chars, min_docs=3):
    """(id, text left, lines dropped) of each row of (id, text); a null id is the smallest."""
    own = lambda i: -(2**63) if i is None else i
    keys = [[line.strip(SPACE).translate({c: c + 32 for c in range(65, 91)}) for line in (t or "").split("\n")] for _, t in rows]
    holders = defaultdict(list)
    for (i, _), found in zip(rows, keys):
        for line in set(found):
            holders[line].append(own(i))
    gone = {line for line, ids in holders.items() if len(line) >= min_chars and len(ids) >= min_docs}
    out = []
    for (i, t), found in zip(rows, keys):
        kept = [x for x, line in zip((t or "").split("\n"), found) if line not in gone or max(holders[line]) == own(i)]
        out.append((str(i), "\n".join(kept), len(found) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("index_bytes", [32 << 20, 1])
def test_line_dedup_equals_brute_force(spark, monkeypatch, index_bytes):
    rng = np.random.default_rng(7)
    # Made-up texts of few different lines, with repeated rows, ids and lines, and null ids and texts.
    lines = ["a common line", "A Common Line ", "\tanother one", "short", "", "é" * 12, *(f"line number {i}" for i in range(30))]
    rows = [(int(i) if i % 11 else None, None if i % 13 == 5 else "\n".join(rng.choice(lines, rng.integers(0, 9)))) for i in rng.integers(0, 150, 300)]
    rows += rows[:20]
    monkeypatch.setattr(linededup, "SHARD_KEYS", 4)
    monkeypatch.setattr(linededup, "PROBES", 50)
    monkeypatch.setattr(linededup, "INDEX_BYTES", index_bytes)
    got = linededup.drop_common_lines(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), min_chars=8)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((str(r.doc_id), r.text, r.n_dropped) for r in got.collect()) == lines_by_brute_force(rows, 8)


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    assert sorted(linededup.PerfectHash.build(np.unique(keys)).numbers(np.unique(keys))) == list(range(len(np.unique(keys))))


def groups_by_brute_force(texts):
    """Set size and smallest linked position of each text."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_near_copies_match_brute_force(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs).collect()}
    assert got == groups_by_brute_force(TEXTS)
    assert neardup.near_duplicates(empty).count() == 0


def test_near_copies_in_clusters_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 3)
    # Made-up texts: each follows another of its family with a few words changed, so that links form chains and islands.
    rng = np.random.default_rng(8)
    texts = []
    for family in range(3):
        texts.append([f"w{family}x{i}" for i in range(150)])
        for _ in range(30):
            changed = list(texts[rng.integers(31 * family, len(texts))])
            for at in rng.integers(0, 150, rng.integers(1, 6)):
                changed[at] = f"new{rng.integers(10**9)}"
            texts.append(changed)
    texts = [" ".join(t) for t in texts]
    want = groups_by_brute_force(texts)
    assert 3 < len({root for _, root in want.values()}) < len(texts)
    got = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_an_id_with_several_texts_links_by_each(spark):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, BASE), (1, other), (2, BASE + " more"), (3, other + " more"), (3, other + " more")]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1)]


@pytest.mark.parametrize("size", [5, 9, 23, 60, 250, 900])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(60):
        pool = rng.integers(0, 2**63, 2 * size + 2, dtype=np.uint64)
        gone = size // 9  # of each set: the similarity stays at 0.8 or more
        a, b = np.sort(pool[:size]), np.sort(pool[gone : size + gone])
        assert np.intersect1d(neardup.signatures(a), neardup.signatures(b)).size or not gone and (a == b).all()


@pytest.mark.parametrize("crowd", [substrings.CROWD, 2, 0])
def test_repeated_passages_match_brute_force(docs, empty, crowd, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", crowd)  # above it, segments are cut finer
    length, count = 100, Counter()
    raw = [(t or "").encode() for t in TEXTS]
    for b in raw:
        count.update(b[i : i + length] for i in range(len(b) - length + 1))
    for r in substrings.remove_repeats(docs, length).collect():
        b = raw[r.doc_id]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if count[b[i : i + length]] > 1:
                gone[i : i + length] = True
        assert (bytes(r.kept), r.n_bytes, r.n_removed) == (bytes(np.frombuffer(b, np.uint8)[~gone]), len(b), gone.sum())
        assert r.n_spans == (np.diff(np.append(0, gone.astype(int))) == 1).sum()
    assert substrings.remove_repeats(empty).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-3, 4, (300, 6)).astype(float)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<double>").withColumn("vector", topk.whole_numbers(F.col("v"), 1))
    want = set()
    for q in range(0, 300, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in topk.top_k(vectors, F.col("vec_id") % 50 == 0).collect()} == want
    assert topk.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held_out", language.held_out(F.col("doc_id")))
    net = language.train_on(docs.where("not held_out"))
    right = language.identify(docs.where("held_out"), net).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(None,), ("12 !",), ("",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, net).collect()} == {("und", 0.0)}


def test_mix_meets_targets(docs, empty, spark, data_root):
    mixed = mixing.mix_sources(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    by = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("source_size").alias("s")).collect()
    assert all(abs(r.n - r.t) <= 0.01 * r.t and r.t <= 2 * r.s for r in by)
    assert sum(r.t for r in by) == pytest.approx(1.5 * sum(r.s for r in by))
    first, again = (sorted(map(str, mixing.mix_sources(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(TEXTS)
    assert mixing.mix_sources(empty).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns full of template marks and backslashes.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\\", "\\<\\|turn|>", None, "<<s>\\", "[\\INST]", "plain"]
    rows = [(1, i, ("user", "assistant", "assistant", None)[i % 4], t) for i, t in enumerate(texts)] + [(2, 0, "us<|er", "x"), (2, 0, "us<|er", "x")]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    back = {r.conv_id: [tuple(t) for t in r.t] for r in out.select("conv_id", chat.read_chats(F.col("formatted")).alias("t")).collect()}
    assert back == {1: [(r or "", t or "") for _, _, r, t in rows[:-2]], 2: [("us<|er", "x")] * 2}
    learned = out.where("conv_id = 1").select(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"]))).first()[0]
    assert learned == [t for _, _, r, t in rows[:-2] if r == "assistant"]


def test_statistics_match_brute_force_and_rules_learn(docs, spark):
    for r in quality.text_statistics(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {i + j for i, w in enumerate(windows) for j in range(3) if Counter(windows)[w] > 1}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice))
    x = np.random.default_rng(2).random((2000, 2))
    bad = (x[:, 0] > 0.7) & (x[:, 1] < 0.5)
    values = {"symbols_per_word": x[:, 0], "stops_per_word": x[:, 1]}
    hit = np.any([rule.covers(values) for rule in quality.learn_rules(values, bad)], axis=0)
    assert (hit == bad).mean() > 0.98
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id bigint, quality int")
    assert quality.apply_rules(docs, quality.fit_rules(docs, labels)).where("kept").count() > 0


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    # Made-up page.
    html = """<html><head><title>T</title></head><body><header>Top</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article class="post-12"><h1>Title &amp; more</h1><p>First <b>bold</b>er   line<br>next<script>var a = "</p>";</script><form>Mail</form>
    <div class="comments">Nice!</div><p>Last paragraph of the article</article><aside>More</aside><footer>&copy;</footer></body></html>"""
    rows = [("http://a.example/1", html), ("http://a.example/2", ""), (None, None), ("x", "<p>Only a < b")]
    got = [r.main_text for r in pages.extract_main_text(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()]
    assert sorted(got) == sorted(["Title & more First bolder line next Last paragraph of the article", "", "", "Only a < b"])


def test_main_text_goes_on_after_scripts_and_an_open_head():
    # Made-up pages.
    script = "<script>for(i=0;i<n;i++){f()}</script>"
    page = f"<html><head><title>T</title>{script}<body><article><p>Before</p>{script}<p>After</p><svg><svg></svg>hidden</svg><p>End</p>{script}</article>"
    assert pages.main_text(page, None) == "Before After End"
    assert pages.main_text("<p>Text</p><SCRIPT>if (a<b) '</scripts>'</Script ><p>more</p><style>p{}", None) == "Text more"


def test_main_text_keeps_all_parts_of_an_article(spark):
    # Made-up pages.
    body, menu = "Long body. " * 60, '<div class="menu"><a href="/">Home</a></div>'
    whole = {
        "a": f"{menu}<article><h1>Title</h1><p>Intro</p><div class=entry>{body}</div></article><div>Imprint</div>",
        "b": f"{menu}<div class=w-1/2><div class=top><h1>Title</h1></div><p>Intro</p><div class=entry>{body}</div></div>",
        "c": f"{menu}<main><h1>Title</h1><section class=first>Intro</section><section class=second>{body}</section></main>",
        "d": f"{menu}<div class=page><h1>Title</h1><article class=x>Intro</article><article class=y>{body}</article></div><div>Imprint</div>",
    }
    rows = [(f"http://{host}.example/{i}", html) for host, html in whole.items() for i in range(2)]
    # Most pages of this host have one section only.
    rows += [(f"http://e.example/{i}", f"<div class=one>{body}</div>") for i in range(3)] + [("http://e.example/4", f"<div class=one>Title Intro</div><div class=two>{body}</div><div class=one>{body}</div>")]
    got = {r.url: r.main_text for r in pages.extract_main_text(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()}
    assert {got[f"http://{host}.example/{i}"] for host in whole for i in range(2)} == {"Title Intro " + body.strip()}
    assert got["http://e.example/4"] == f"Title Intro {body}{body}".strip()


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    # Made-up texts: `near` differs from `text` in its last word.
    text, other, alone = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    near = text.rsplit(" ", 1)[0] + " end"
    rows = [(5, near), (1, text), (5, other), (5, other), (None, alone), (None, alone), (None, text), (5, ""), (None, None)]
    got = neardup.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(1, text), (5, other), (None, alone), (5, ""), (None, None)])


def test_mix_samples_rows_with_repeated_ids_one_by_one(spark):
    # Made-up texts. A third of each source's rows share an id, or have none; in source c they are copies throughout.
    rows = [(None if s == "b" else 7, f"{s}{'' if s == 'c' else i} word word word", s) for s in "abc" for i in range(200)]
    rows += [(1000 * ord(s) + i, "word " * (3 + i % 4), s) for s in "abc" for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    results = [mixing.mix_sources(t, share=0.5, weights=(1.0,)).collect() for t in (table.repartition(5), table.coalesce(1))]
    assert len(results[0]) == len(rows)
    for s in "abc":
        mine = [r for r in results[0] if r.source == s]
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 3
        assert 50 < sum(r.copies for r in mine if r.doc_id in (7, None)) < 150
    assert Counter(map(tuple, results[0])) == Counter(map(tuple, results[1]))


def test_boxes_that_a_hosts_pages_share_are_no_text(spark):
    # Made-up pages. The box has no telling name; only the other pages of its host give it away.
    def page(i, box="Fresh seeds every spring, order yours today", lead=True):
        body = " ".join(f"word{i * 50 + j}" for j in range(50))
        return (f"<body><div class=page><h1>Weekly report</h1>" + f"<div class=lead>Lead of {i}</div>" * lead + f"<div class=x1>{box}</div>"
                f"<div class=entry>{body}</div></div></body>"), f"Weekly report {f'Lead of {i} ' * lead}", body

    pages_of = {"shared": [page(i) for i in range(6)], "copies": [page(1)] * 6, "own": [page(i, f"Box of {i}") for i in range(6)]}
    rows = [(f"http://{h}.example/{i}", p[0], 1) for h, ps in pages_of.items() for i, p in enumerate(ps)]
    got = {r.url: r.main_text for r in pages.extract_main_text(spark.createDataFrame(rows, "url string, html string, repeated_paths int")).collect()}
    for i in range(6):
        _, start, body = pages_of["shared"][i]
        assert got[f"http://shared.example/{i}"] == start + body
        assert got[f"http://copies.example/{i}"] == "Weekly report Lead of 1 Fresh seeds every spring, order yours today " + pages_of["copies"][i][2]
        assert got[f"http://own.example/{i}"] == f"Weekly report Lead of {i} Box of {i} " + pages_of["own"][i][2]
    html = pages_of["shared"][0][0]
    assert "Fresh seeds" in pages.main_text(html, None)  # without the host's votes the box stays


def test_mix_draws_documents_by_their_chances(spark):
    # Made-up texts. Every source holds the same 20 documents, so each is one more draw from them.
    draws, priorities = 1500, [1.0] * 8 + [2.0] * 8 + [8.0] * 4
    rows = [(20 * d + i, "a b c d e", f"s{d}", p) for d in range(draws) for i, p in enumerate(priorities)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, worth double")
    got = mixing.mix_sources(table, share=0.8, weights=(1.0,), max_copies=1, priority="worth").collect()
    taken = np.zeros(20)
    for r in got:
        taken[r.doc_id % 20] += r.copies
    # 16 of 20 documents: the four of priority 8 for certain, 12 among the others, those of priority 2 for certain as well.
    assert taken.sum() == 16 * draws
    assert np.allclose(taken / draws, [0.5] * 8 + [1.0] * 12, atol=0.06)
    got = mixing.mix_sources(table, share=0.6, weights=(1.0,), max_copies=1, priority="worth").collect()
    taken = np.zeros(20)
    for r in got:
        taken[r.doc_id % 20] += r.copies
    assert taken.sum() == 12 * draws
    assert np.allclose(taken / draws, [1 / 3] * 8 + [2 / 3] * 8 + [1.0] * 4, atol=0.06)


def test_mix_prefers_long_documents_and_counts_odd_priorities_as_one(spark):
    # Made-up texts.
    rows = [(i, "w " * (10 if i % 2 else 160), "s", (1.0, None, -1.0, float("nan"), float("inf"))[i % 5]) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, worth double")
    got = mixing.mix_sources(table, share=0.5, priority="worth").collect()
    short, long = (np.mean([r.copies for r in got if r.size == n]) for n in (10, 160))
    assert long / short == pytest.approx(2, rel=0.2)
    assert abs(sum(r.size * r.copies for r in got) - got[0].target) <= 80  # one document fills the gap: half the longest may be missing


def test_spans_of_repeated_rows_are_listed_once(spark, monkeypatch):
    # Made-up text.
    text, tables, stored = " ".join(map(str, range(300))), {}, substrings.stored
    monkeypatch.setattr(substrings, "stored", lambda df, job: tables.setdefault(job, stored(df, job)))
    got = substrings.remove_repeats(spark.createDataFrame([(1, text)] * 30, "doc_id bigint, text string")).collect()
    assert [(r.n_removed, r.n_spans) for r in got] == [(len(text), 1)] * 30
    spans = [tuple(s) for r in tables["substring-spans"].collect() for s in r.spans]
    assert len(spans) == len(set(spans))


def test_rules_learn_from_one_row_per_labelled_id(spark, monkeypatch):
    # Made-up texts.
    rows = [(max(0, i - 40), " ".join(f"w{i}x{j}" for j in range(60))) for i in range(50)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id bigint, quality int")
    learned = []
    monkeypatch.setattr(quality, "learn_rules", lambda x, bad: learned.append(len(bad)) or [])
    quality.fit_rules(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    assert learned == [10]


def test_language_sample_is_drawn_by_row(spark, monkeypatch):
    # Made-up texts that all have one id or none, half of them copies.
    rows = [(i, f"text {k}" if half else "copy", "en") for i in (7, None) for half in (0, 1) for k in range(500)]
    sizes = []
    monkeypatch.setattr(language.ByteNetwork, "train", lambda x, y, languages: sizes.append(len(x)))
    language.train_on(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), docs_per_language=200)
    assert 50 < sizes[0] < 200

"""The text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm import byte_bpe, components, content_shards, line_frequency, line_runs, main_text, multiset_hash, near_duplicates, packing, passages, quality, revisits

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ré") for b in ("t", "ston", "va", "xel", "", "ß,")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice("    \n") for _ in range(n)).strip()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 200)
    return {
        1: base,
        2: base,
        3: base.replace("kat", "other", 1),
        4: prose(2, 120) + "\n" + " ".join(base.split()[20:90]),
        5: None,
        6: "",
        7: " \n\t ",
        8: "one",
        9: "one",
        10: "a b " * 3000,
        11: prose(3, 30_000),
        12: "x" * 100_000,
        13: prose(4, 19),
        14: "Ünï ☃ 😀 \x00 \x1c don't <|endoftext|> ﬁ   end\n\n",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, a repeated row, and columns whose names the operators could use themselves."""
    rows = [(k, t, None if k == 3 else "h", 1, "s", 0.5) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, _id int, spans string, score double")


@pytest.fixture
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_repeated_passages_to_the_word(docs, empty, texts):
    seen, expected = set(), {}
    for key, text in texts.items():
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[key] = (b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone))
    found = by_id(passages.remove_repeated_passages(docs, layout=False))
    assert {k: (r.text, r.n_words, r.n_removed) for k, r in found.items()} == expected
    kept = by_id(passages.remove_repeated_passages(docs, carry=["source"]))
    assert kept[11].text == texts[11] and kept[2].text == "" and kept[1].carried.source == "h"
    assert passages.remove_repeated_passages(empty).count() == 0


def test_line_runs_of_three_lines_are_found(spark, docs, empty):
    rows = [(1, "A one\nb two\n\nc three\nd four"), (2, "new\na  ONE\nB two\nc three\nlast"), (3, "b two\nother\nd four")]
    found = by_id(line_runs.remove_repeated_line_runs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[k].text for k in (1, 2, 3)] == [rows[0][1], "new\nlast", rows[2][1]]
    assert (found[2].n_lines, found[2].n_removed) == (5, 3)
    assert line_runs.remove_repeated_line_runs(docs).count() == docs.count()
    assert line_runs.remove_repeated_line_runs(empty).count() == 0


def test_repeated_single_lines_are_found(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"a one\n{passage}\nb two"), (2, f"c three\n{passage.upper()}\nd four"), (3, "only line"), (4, "Only  line"), (5, "e five\na one\nf six")]
    found = by_id(line_runs.remove_repeated_line_runs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: r.text for k, r in found.items()} == {1: rows[0][1], 2: "c three\nd four", 3: "only line", 4: "", 5: rows[4][1]}


def test_near_duplicate_groups(spark, docs, empty):
    found = by_id(near_duplicates.near_duplicate_groups(docs, shingle=3, threshold=(85, 100)))
    groups = {k: r.component_id for k, r in found.items()}
    assert groups == {k: 1 if k in (2, 3) else 8 if k == 9 else k for k in found}
    assert all(r.kept == (r.component_id == k) for k, r in found.items()) and found[5].n_shingles == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    # edited copies of one text are linked through it, though not with each other
    base = prose(9, 150).split()
    copies = [(0, " ".join(base))] + [(k, " ".join(f"new{k}" if i in (k, k + 40) else w for i, w in enumerate(base))) for k in range(1, 40)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(copies, "doc_id long, text string"), shingle=3, threshold=(85, 100))
    assert {r.component_id for r in found.collect()} == {0}


def test_near_duplicates_among_pages_of_one_template(spark):
    # all pages share 364 of 400 shingles, which is too little; pages 2k and 2k + 1 share 370, which is enough
    template = " ".join(f"t{i}" for i in range(366))
    pages = [(k, " ".join([template, *(f"pair{k // 2}x{i}" for i in range(6)), *(f"own{k}x{i}" for i in range(30))])) for k in range(80)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(pages, "doc_id long, text string"), shingle=3, threshold=(85, 100))
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k - k % 2 for k in range(80)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k + 1, k) for k in range(50)] + [(k, 100) for k in range(101, 160)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 160)}


def test_quality_on_held_out_texts(spark, docs):
    good = [(k, prose(k, 60), 1) for k in range(80)]
    bad = [(k, " ".join(w.upper() + "!!" for w in prose(k, 60).split()), 0) for k in range(80, 160)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    model = quality.fit(rows, rows.where("doc_id % 2 = 0"))
    judged = rows.where("doc_id % 2 = 1").withColumn("score", quality.quality_score(F.col("text"), model))
    assert judged.where("(score >= 0.5) = (label = 1)").count() == 80
    scores = by_id(docs.withColumn("score", quality.quality_score(F.col("text"), model)))
    assert scores[5].score == scores[6].score == scores[7].score == pytest.approx(0.5)
    untrained = quality.fit(rows, rows.limit(0))
    assert {r.score for r in rows.select(quality.quality_score(F.col("text"), untrained).alias("score")).collect()} == {0.5}


def test_multiset_hash_adds_up(spark, docs, empty, texts):
    rows = spark.createDataFrame([("One. Two.\nThree.", "Three.\nTwo. One.", "One.", "Two.\nThree.")], "a string, b string, c string, d string")
    a, b, c, d = (multiset_hash.text_vector(F.col(k)) for k in "abcd")
    checks = rows.select(a == b, a == c, multiset_hash.add_vectors(c, d) == a, multiset_hash.subtract_vectors(a, c) == d).first()
    assert tuple(checks) == (True, False, True, True)
    found = by_id(multiset_hash.edited_fingerprints(docs))
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint and found[5].n_chars == 0
    assert found[2].near_next > 0.7 and found[11].near_next < 0.3 < found[11].near_edited
    assert multiset_hash.edited_fingerprints(empty).count() == 0


def test_frequent_lines_of_a_host_are_taken_out(spark, docs, empty):
    body = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(30)]
    rows = [(k, f"Read  MORE here\n{text}", "a") for k, text in enumerate(body)] + [(90, "read more here\n" * 20 + "few words", "a"), (91, f"read more here\n{body[0]}", None)]
    found = by_id(line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[3].frequent_lines == [0] and found[3].n_frequent_words == 3 and found[3].kept and not found[90].kept
    assert found[91].frequent_lines is None and found[90].n_dup_lines == 19
    judged = by_id(line_frequency.judge_documents(docs))
    assert (judged[10].n_words, judged[10].n_repeat_words, judged[10].base_failed) == (6000, 6000, True) and judged[5].n_words == 0
    assert line_frequency.judge_documents(empty).count() == 0


def test_documents_are_judged_by_what_frequent_lines_leave(spark):
    notice = " ".join(f"notice{i}" for i in range(30))
    own = {k: "\n\n".join(" ".join(f"d{k}w{i}" for i in range(part, part + 20)) for part in range(0, 40 if k < 12 else 60, 20)) for k in range(24)}
    rows = [(k, f"{text}\n{notice}", "a") for k, text in own.items()]
    alone = (99, "\n".join(" ".join(f"r{k}w{i}" for i in range(20)) for k in range(4)), "b")
    docs = spark.createDataFrame(rows + [alone] * 12, "doc_id long, text string, source string")  # one row stands there 12 times
    judged = by_id(line_frequency.judge_documents(docs))
    assert not any(r.base_failed for r in judged.values())
    assert {k for k, r in judged.items() if r.kept} == {*range(12, 24), 99} and judged[99].frequent_lines is None
    left = line_frequency.take_out_lines(docs).collect()
    assert {r.doc_id: r.text for r in left} == {k: text.replace("\n\n", "\n") for k, text in own.items()} | {99: alone[1]} and len(left) == 25


def test_frequent_lines_of_a_host_with_a_third_of_all_rows(spark):
    # the notice is in 1,100 of the large host's 60,000 documents: under 2 %
    notice = F.when((F.col("id") < 3300), "all rights reserved\n").otherwise("")
    source = F.when(F.col("id") % 3 == 0, "large").otherwise(F.concat(F.lit("small"), F.col("id") % 1000))
    rows = spark.range(180_000).select(F.col("id").alias("doc_id"), F.concat(notice, F.lit("text "), "id").alias("text"), source.alias("source"))
    found = line_frequency.frequent_line_words(rows.withColumnRenamed("source", "host")).where("doc_id % 3 = 0")
    assert found.where("n_frequent_words = 3").count() == found.count() == 1100


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_byte_bpe_matches_the_rank_files_library(docs, empty, texts):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.read_ranks(path)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary))
    for key, text in texts.items():
        if key != 12:  # the public encoder takes very long for one word of that length
            assert found[key].ids == public.encode_ordinary(text or "")
        assert bytes(found[key].decoded) == (text or "").encode()
    assert byte_bpe.encode_texts(empty, vocabulary).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_packing_keeps_every_token_once(docs, empty, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        source = file.read()
    pieces = packing.pack_documents(docs.distinct(), source, length=256).toPandas()
    whole = Tokenizer.from_str(source)
    for key, text in texts.items():
        own = pieces[pieces.doc_id == key].sort_values("start")
        ids = [int.from_bytes(b[k : k + 4], "little") for b in own.ids for k in range(0, len(b), 4)]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    filled = pieces.sort_values("offset").groupby("sequence_id").apply(lambda s: list(s.offset) == [0, *s.length.cumsum()][:-1] and s.length.sum())
    assert sorted(filled)[1] == 256 == filled.max()
    assert packing.pack_documents(empty, source).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_words_that_share_their_parts_are_encoded_once():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    encoder, table = packing.token_table(source)
    table.clear()
    texts = ["Café café, (CAFÉ) \t", "it's IT'S ,'s 'tis", "12 ’“…", "<|endoftext|>a", "İ Σς ½ e\u0301", ""]  # made up for the test
    ids = packing.token_ids(pa.array(texts), encoder, table, 1)
    assert [x.tolist() for x in ids] == [[*x.ids, 1] for x in Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)]
    table.clear()
    packing.token_ids(pa.array(["word Word, (WORD) word. WORD,"]), encoder, table, 1)
    assert set(table.known) == {"word", ",", "(", ")", "."}


def test_training_keeps_the_features_of_its_texts_once(monkeypatch):
    monkeypatch.setattr(quality.W, "SLICE_BYTES", 1 << 14)
    monkeypatch.setattr(quality, "EPOCHS", 1)
    rng = random.Random(9)
    texts = pa.array(["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=3000)) for _ in range(1500)])  # made up for the test
    sizes = [len(np.unique(quality.features(*quality.W.utf8(texts.slice(k, 1)))[0])) for k in range(0, 1500, 50)]
    tracemalloc.start()
    quality.train(texts, np.arange(1500) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    model = quality.BUCKETS * quality.DIMENSIONS * 4
    assert peak < 1.3 * 8 * 1500 * np.mean(sizes) + 2.5 * model


def test_neighbours_are_searched_by_all_shared_words():
    rare, common = " ".join(f"r{i}" for i in range(16)), " ".join(f"c{i}" for i in range(80))
    texts = [f"{rare} {common}", rare, common, common, *(f"z{i} z{i + 1}" for i in range(20))]
    assert packing.neighbour_search(pa.array(texts))(0, np.arange(len(texts)) > 0).tolist() == [2, 3, 1]


def test_packing_searches_again_from_the_last_document():
    near = {0: [3], 3: [5], 5: [0, 3]}
    pieces = packing.pack([10] * 6, lambda seed, free: np.array([x for x in near.get(seed, []) if free[x]], np.int64), 40)
    assert [p[0] for p in pieces[:4]] == [0, 3, 5, 1]


def test_related_documents_share_a_shard(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(f"topic{k % 16}x{rng.randrange(60)}" if rng.random() < 0.5 else f"w{rng.randrange(400)}" for _ in range(100))) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = content_shards.with_shards(docs, sum(len(text) + 64 for _, text in rows) // 16 + 1).toPandas()
    met = found.groupby([found.doc_id % 16, "shard"]).size()
    assert len(found) == 800 and found.shard.nunique() == 16 and (met**2).sum() / (16 * 50**2) > 0.6
    # copies of one text fill as many shards as their size asks for
    copies = spark.createDataFrame([(k, "one text " * 20) for k in range(400)], "doc_id long, text string")
    assert content_shards.with_shards(copies, 400 * 244 // 8 + 1).groupBy("shard").count().where("count < 100").count() == 8


def test_main_text_leaves_out_other_parts(spark):
    page = """<html><head><title>x</title><style>p{}</style></head><body><header><a href=/>Home</a> Site</header>
    <div id="cookie-notice">We use cookies to give you the best experience of all.</div><nav><ul><li><a>A</a><li><a>B</a></ul></nav>
    <div class="side-bar sidebar"><p>A long text beside the story that goes on and on and on for many words.</p></div>
    <article><h1>Title</h1><p>First &amp; last &lt;b&gt;<br>line with <a href=x>one link</a>.<p>Yes.</p><script>var t="</p>";</script></article>
    <form><label>Mail</label><input><button>Send</button></form><section class="comments"><p>I like this long and thoughtful article, thank you.</p></section>
    <footer>&copy; 2024</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>5 < 6 & <b>so</b> on" + " word" * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("other"))
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "Title\nFirst & last <b> line with one link.\nYes.", 2: "", 3: "", 4: "5 < 6 & so on" + " word" * 30}


STORY = " ".join(f"word{i}" for i in range(40))


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form id=f1><div class=wrap><div class=menu><a href=/>Home</a></div><h1>The title</h1><p>{STORY}</p></div></form>",
        f'<body><div class="layout has-sidebar"><article><h1>The title</h1><p>{STORY}</article><div class=sidebar><p>{STORY}</div></div>',
        f'<body><article class="post comments-open"><h1>The title</h1><p>{STORY}</article><div class=comments><article><p>{STORY}</article></div>',
        f'<body><article><header class="entry-header"><h1>The title</h1></header><p>{STORY}</article>',
        f'<body><div class=promoted><article><h1>The title</h1><p>{STORY}</article><article><a href=/x>A teaser</a></article></div>',
        f"<body><div><a href=/a>Home</a></div><div><a href=/b>News</a></div><div>The title</div><div>{STORY}</div><div><a href=/c>More</a></div><div><a href=/d>Next</a></div><div>Imprint</div>",
    ],
    ids=["form around the page", "layout name", "state name", "own header", "article in another part", "no names at all"],
)
def test_words_and_links_tell_the_article_apart(page):
    assert main_text.main_text(page) == f"The title\n{STORY}"


def test_text_deep_inside_a_link_counts_as_linked():
    page = "<a name=top><p>Before</p><a href=/n><div><div><div><div><h3>Another story</h3></div></div></div></div></a><p>After</p>"
    assert main_text.text_blocks(page) == [("Before", 0.0, 0), ("Another story", 1.0, 0), ("After", 0.0, 0)]


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1)
    rows = [
        (1, "http://www.Site.org:80/a?y=2&x=1#top", 0, 200, {"ETag": '"1"', "Content-Type": "text/html", "Date": "old"}, "first"),
        (2, "https://site.org/a?x=1&y=2", 50, 304, {"etag": 'W/"1"', "Content-Type": "none", "date": "new", "Date": "newer"}, None),
        (3, "https://site.org/a?x=1&y=2", 51, 200, {"ETag": '"2"'}, "second"),
        (4, "https://site.org/a?x=1&y=2", 52, 304, {"ETag": '"1"'}, None),
        (5, "https://site.org/b", 60, 304, None, None),
        (6, None, None, 304, None, None),
    ]
    records = spark.createDataFrame([(i, u, None if t is None else start + timedelta(hours=t), s, h, b) for i, u, t, s, h, b in rows], "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.state, r.body) for k, r in found.items()} == {2: ("resolved", "first"), 4: ("changed", None), 5: ("no response", None), 6: ("no response", None)}
    assert found[2].headers == {"etag": 'W/"1"', "content-type": "text/html", "date": "newer"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0

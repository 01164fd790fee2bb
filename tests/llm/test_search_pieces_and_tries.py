"""Lexical search, sentencepiece ids and conversation tries against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from lakeload.llm import conversation_trie, lexical_search, piece_bpe

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one", "Ünï ☃ 😀 \x00 \x1c don't <s> </s> <0x41> ▁▁ ﬁ   end\n\n", "a b " * 3000, "x" * 50_000, "  two  spaces", "中文字符 é‍",
]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(["ka", "lo", "Mi", "né", "pu", "ton", "12", "-", ","]) + rng.choice(["", "", " ", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    return [*ODD_TEXTS, *(prose(rng, rng.randint(1, 300)) for _ in range(150))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators could use themselves."""
    return spark.createDataFrame([(k, t, 1, "s", 0.5) for k, t in enumerate(texts)], "doc_id long, text string, item int, ids string, score double")


# --- sentencepiece ids


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_merging_gives_the_library_s_ids_and_texts(docs, texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_bpe.decode_ids(piece_bpe.encode_texts(docs, model), model).collect()
    expected = {k: library.encode(text or "") for k, text in enumerate(texts)}
    assert {row.doc_id: row.ids for row in rows} == expected
    assert {row.doc_id: row.decoded for row in rows} == {k: library.decode(ids) for k, ids in expected.items()}


def test_no_documents_have_no_ids(docs, model):
    assert piece_bpe.decode_ids(piece_bpe.encode_texts(docs.limit(0), model), model).count() == 0


# --- lexical search


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def ranked_by_hand(texts: dict, items: dict, k: int) -> list[tuple]:
    counts = {doc: Counter(terms(text)) for doc, text in texts.items()}
    n_docs, n_all = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            length = 50 + 50 * c.total() * n_docs // n_all
            parts = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))), c[t]) for t in set(terms(text)) if c[t])
            scores.append((-sum(w * (10**9 * tf // (1000 * tf + 20 * length)) for w, tf in parts), doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block", [4, 1000])
def test_search_equals_scoring_every_document(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 1)  # small trees of documents, so that many nodes are dropped
    rng = random.Random(6)
    items = {k: prose(rng, rng.randint(1, 40)) for k in range(20)} | {20: "", 21: "no such words", 22: "ONE"}
    table = spark.createDataFrame([*items.items(), (3, items[3]), (20, None)], "item_id int, text string")
    found = lexical_search.best_documents(docs, table, k=7, block=block)
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(dict(enumerate(texts)), items, 7)


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


# --- conversation tries


def nodes_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for start, convs in members.items():
        below = [other for other in members if other[: len(start)] == start]
        children = [other for other in below if len(other) == len(start) + 1]
        leaves = [a for a in below if not any(len(b) == len(a) + 1 and b[: len(a)] == a for b in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(conv) for conv in convs if len(conversations[conv]) == len(start))
        parent = members[start[:-1]][0] if start else -1
        rows.append((convs[0], len(start), parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("subtree", [2, 50_000])
def test_trie_equals_grouping_every_prefix(spark, subtree, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 10)
    rng = random.Random(7)
    conversations = {k: [(rng.choice(["user", ""]), rng.choice(["hi", "hé", ""])) for _ in range(rng.randint(0, 5))] for k in range(60)}
    conversations |= {k: [("user", "the same"), ("assistant", "start")] for k in range(60, 90)}
    conversations[90] = [("user", str(k % 3)) for k in range(300)]
    rows = [(conv, turn or None, role or None, text or None, "x") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, digest string")
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = conversation_trie.prefix_trie(table.repartition(5), ids, subtree=subtree).collect()
    assert sorted(tuple(-1 if value is None else value for value in row) for row in found) == nodes_by_hand(conversations)
    assert conversation_trie.prefix_trie(table.limit(0)).count() == 0


def test_a_repeated_turn_counts_again(spark):
    table = spark.createDataFrame([(1, 0, "user", "hi")] * 2 + [(2, 0, "user", "hi")], "conv_id long, turn int, role string, text string")
    assert sorted((row.depth, row.n_convs) for row in conversation_trie.prefix_trie(table).collect()) == [(0, 2), (1, 2), (2, 1)]


def test_slots_are_distinct_and_without_gaps():
    keys = np.random.default_rng(1).integers(0, 300, (5000, 2), dtype=np.uint64)
    slots, count = conversation_trie.perfect_slots(keys)
    keys = list(map(tuple, keys.tolist()))
    assert sorted(set(slots.tolist())) == list(range(count))
    assert len(set(zip(keys, slots.tolist(), strict=True))) == count == len(set(keys))

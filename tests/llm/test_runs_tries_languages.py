"""Periodic runs, conversation tries and language identification against plain versions."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.llm import language_id, periodic_runs, prefix_trie
from parcelkit.sources.snapshot import materialize


def plain_lyndon_lengths(a: list[int]) -> list[int]:
    """The distance from each place to the next smaller suffix."""
    return [next((j for j in range(i + 1, len(a)) if a[j:] < a[i:]), len(a)) - i for i in range(len(a))]


def test_lyndon_lengths_reach_the_next_smaller_suffix():
    rng = np.random.default_rng(0)
    for _ in range(500):
        a = rng.integers(0, rng.integers(1, 5), rng.integers(0, 25)).tolist()
        assert periodic_runs.lyndon_lengths(a).tolist() == plain_lyndon_lengths(a)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = set(), len(words)
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            stop = start
            while stop + q < n and words[stop] == words[stop + q]:
                stop += 1
            length = stop + q - start
            smallest = not any(words[start : start + length - d] == words[start + d : start + length] for d in range(1, q))
            if stop > start and length >= max(24, 3 * q) and smallest:
                found.add((start, length, q))
            start = max(stop, start + 1)
    return sorted(found)


def test_runs_match_every_period(spark):
    # Texts made up for the test: a few repeated roots one after another.
    rng, texts = np.random.default_rng(1), {1: None, 2: "", 3: " \n", 4: "one", 5: "a b " * 5000}
    for i in range(6, 200):
        words: list[str] = []
        for _ in range(rng.integers(1, 5)):
            root = rng.integers(0, rng.integers(1, 4), rng.integers(1, 12)).tolist()
            words += [f"é{k}" for k in (root * 70)[: rng.integers(1, 70)]]
        texts[i] = "\t".join(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, best int")
    for r in periodic_runs.word_runs(docs).withColumn("best", periodic_runs.most_repeated(F.col("runs"))).collect():
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words) if r.doc_id != 5 else [(0, 10_000, 2)]
        assert [tuple(x) for x in r.runs] == runs
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        most = max((length / q for _, length, q in runs), default=None)
        assert (r.best and tuple(r.best)) == next((x for x in runs if x[1] / x[2] == most), None)


def plain_nodes(said: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return Counter(
        (len(n), min(m), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(said[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items())


@pytest.mark.parametrize("task", [100_000, 9])
def test_trie_has_every_beginning(spark, monkeypatch, task):
    monkeypatch.setattr(prefix_trie, "TASK", task)
    monkeypatch.setattr(prefix_trie, "IDS", 7)
    # Chat turns made up for the test; a third of the conversations are equal, one is long, one is turnless.
    rng = np.random.default_rng(2)
    said = {i: [("user", "hi é")] * 3 if i % 3 == 0 else [(("user", "bot")[k % 2], f"t{x}") for k, x in enumerate(rng.integers(0, 3, rng.integers(1, 9)))]
            for i in range(90)}
    said[95], said[-4], said[97] = [("", "")] * 300, said[1], []
    rows = [(c, None if k == 0 else k, r or None, t or None, "x") for c, turns in said.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    every = spark.createDataFrame([(c,) for c in said], "conv_id long")
    paths = materialize(prefix_trie.conversation_paths(turns, also=every), "paths")
    found = prefix_trie.prefix_nodes(paths).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert Counter(map(tuple, found.collect())) == plain_nodes(said)


def test_no_turns_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(materialize(prefix_trie.conversation_paths(turns), "paths")).count() == 0


def test_exits_are_found_in_any_order():
    rng, paths = np.random.default_rng(3), []
    for _ in range(300):
        turns, path = rng.integers(0, 2, rng.integers(0, 40)).tolist(), [prefix_trie.ROOT]
        for t in turns:
            path.append(hashlib.md5(path[-1] + bytes([t])).digest())
        paths.append(path)
    paths = list({p[-1]: p for p in paths}.values())
    trie = prefix_trie.ZFastTrie()
    for k in range(0, len(paths), 50):
        trie.insert([(p, [0] * len(p), 1, 1, None) for p in paths[k : k + 50]])
    for p in paths:
        node = trie.locate(p)
        assert node.extent == len(p) - 1 and node.path[node.extent] == p[-1]
        assert all(child.parent is node and child.extent > node.extent for child in node.children.values())


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs, docs.where(~held))
    out = language_id.predict(docs.where(held), model).toPandas()
    assert (out["lang_pred"] == out["lang"]).mean() >= 0.97 and out["score"].between(0, 1).all()
    assert (out["lang_pred"] == out["lang"])[out["accepted"]].mean() >= 0.97
    odd = [(1, None, "a"), (2, "", "a"), (3, "12 ... !?", "a"), (4, "the", "a"), (4, "the", "a"), (None, "und der die " * 20_000, None)]
    rows = spark.createDataFrame(odd, "doc_id long, text string, score string")
    found = [(r.doc_id, r.lang_pred) for r in language_id.predict(rows, model, keep=["doc_id"]).collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de")]
    assert language_id.train(docs, docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(rows, None, keep=["doc_id"]).collect()} == {"und"}

"""Merkle proofs, web archives and hard negatives against plain Python."""

from __future__ import annotations

import base64
import hashlib
import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from logspan.llm import chat_format, hard_negatives, merkle, warc


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes):
    """The root above ``nodes``, and for each node the digests before and after it on every level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 8 * 8 : i // 8 * 8 + 8]
            path.append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
        nodes = [_digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def _proofs(rows):
    """Root, subroot and path by key for rows of key, group and leaf."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((k, leaf) for k, of, leaf in rows if of == g) for g in groups}
    subroots = {g: _climb([leaf for _, leaf in tree]) for g, tree in trees.items()}
    root, above = _climb([subroots[g][0] for g in groups])
    return {
        k: (root, subroots[g][0], path + top) for g, top in zip(groups, above) for (k, _), path in zip(trees[g], subroots[g][1])
    }


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_equal_those_of_a_tree_in_memory(spark, block_levels):
    sizes = {None: 1, "": 2, "a": 8, "é": 9, "z": 70 if block_levels == 1 else 600}
    rows = [(10_000 * i + k, g, _digest(f"{g}{k}")) for i, (g, n) in enumerate(sizes.items()) for k in range(n)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, lang string, leaf string")
    expected = _proofs(rows)
    # An extra column passes through.
    found = merkle.verify(merkle.prove(docs.withColumn("kept", F.lit(7)), block_levels=block_levels), "leaf").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["root"], r["subroot"], [(s["before"], s["after"]) for s in r["path"]]) == expected[r["doc_id"]]
        assert r["verified"] and r["kept"] == 7


def test_changed_missing_and_repeated_rows_in_a_manifest(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, None, None), (2, "a", ""), (3, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    received = F.when(F.col("doc_id") == 2, merkle.leaf_digest(F.lit(2), F.lit(None))).when(F.col("doc_id") != 3, F.col("leaf"))
    found = merkle.verify(merkle.prove(leaves.withColumn("received", received)), "received").collect()
    assert {r["doc_id"]: r["verified"] for r in found} == {1: True, None: False, 2: False, 3: False}
    assert len(found) == 5 and len({r["root"] for r in found}) == 1
    assert merkle.prove(leaves.limit(0)).count() == 0


def test_missing_nodes_are_those_that_leaves_cannot_derive():
    # Leaves 6 to 17 of 100: their runs reach from 0 to 23.
    assert merkle.missing_nodes(6, 17, 100) == [
        *((0, i) for i in range(6)), *((0, i) for i in range(18, 24)), *((1, i) for i in range(3, 8)), (2, 1)
    ]
    assert merkle.missing_nodes(0, 99, 100) == [] == merkle.missing_nodes(0, 0, 1)


#: Made-up pages; some hold what separates the records of an archive.
PAGES = [
    (4, "http://WWW.Example.org/b?q#x", "same"), (2, "https://example.org:8080/a", "same"), (9, None, None), (8, "no url", ""),
    (None, "http://user@a.b.example/", "same"), (5, "http://x.example/\r\nWARC-Type: revisit", "WARC/1.1\r\nWARC-Warcinfo-ID: <x>\r\n\r\n\r\n\r\n"),
    (6, "http://x.example", "é" * 70_000), (7, "http://example.com/", "﻿\r\n"), (2, "https://example.org/a", "same"),
]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_read_back_as_written(spark, scratch_dir, least):
    pages = spark.createDataFrame([(*p, "mine") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    warc.write_archive(pages, f"{scratch_dir}/archive", least_bytes=least)
    found = warc.read_archive(spark, f"{scratch_dir}/archive").collect()

    def described(key, text):
        data, first = text.encode(), min(k for k, _, other in PAGES if (other or "") == text and k is not None)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = len(data) >= least and key != first
        return (key, len(data), digest, "revisit" if again else "response", first if again else None, None if again else text)

    order = lambda row: [(x is not None, x) for x in row]
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"]) for r in found]
    assert sorted(got, key=order) == sorted((described(k, t or "") for k, _, t in PAGES), key=order)
    assert all(r["intact"] for r in found)

    history = warc.capture_history(warc.read_archive(spark, f"{scratch_dir}/archive")).collect()
    keys = [(r["url_key"].encode(), r["captured_at"], (r["page_id"] is not None, r["page_id"])) for r in history]
    assert keys == sorted(keys) and len(keys) == len(PAGES)
    assert {"org,example)/b?q", "org,example)/a", "example,b,a)/", "no url", ""} <= {r["url_key"] for r in history}


def test_an_empty_archive_has_no_captures(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/archive")
    assert warc.capture_history(warc.read_archive(spark, f"{scratch_dir}/archive")).count() == 0


def test_sorted_runs_merge_in_order():
    rng = random.Random(3)
    for n in range(10):
        runs = [sorted((rng.randrange(9), rng.random()) for _ in range(rng.randrange(7))) for _ in range(n)]
        assert list(warc.merge_sorted([iter(r) for r in runs])) == list(heapq.merge(*runs))


def _mined(rows, is_anchor, positives=5, negatives=3):
    """All scores of every anchor, in order."""
    rows = [(k, [math.floor(256 * x) for x in v], l) for k, v, l in rows if None not in (k, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for key, vector, label in rows:
        if not is_anchor(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, l) for k, v, l in rows if k != key)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -top <= 100 * -s[0] <= 95 * -top]
            found |= {(key, positive, i + 1, k, -top, -s) for i, (s, k, _) in enumerate(window[:negatives])}
    return found


@pytest.mark.parametrize("blocks", [(16_384, 4_096, 128), (50, 7, 3)])
def test_hard_negatives_equal_a_full_scan(spark, monkeypatch, blocks):
    for name, value in zip(("BLOCK_ROWS", "BLOCK_ANCHORS", "CHUNK"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(5)
    # Coarse components give many equal scores, and zeros make windows of a single score.
    rows = [(k, [rng.choice((-0.5, 0.0, 0.25, 0.5)) for _ in range(4)], rng.randrange(3)) for k in range(300)]
    rows += [(k, [0.5, 0.5, 0.0, 0.0], k % 2) for k in range(300, 360)]
    rows += [(400, None, 1), (401, [0.5, None, 0.0, 0.0], 1), (402, [math.nan, 0.5, 0.0, 0.0], 0), (403, [math.inf] * 4, 0), (404, [0.5] * 4, None), (None, [0.5] * 4, 1)]
    vectors = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<double>, label int, anchor string")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert {tuple(r) for r in found} == _mined(rows, lambda k: k % 5 == 0)


def test_hard_negatives_of_empty_repeated_and_uneven_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    mine = lambda rows: {tuple(r) for r in hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.lit(True)).collect()}
    assert mine([]) == set()
    assert mine([(1, [1.0], 0)]) == set()
    rows = [(1, [1.0], 0), (2, [1.0, 9.0], 0), (3, [0.75], 1), (4, [], 1)]
    assert mine(rows + rows) == _mined(rows, lambda k: True)


def test_long_conversations_and_digests_equal_plain_python(spark):
    # Made-up turns with control strings, a byte-order mark and runs of one role.
    said = [(7, i, ("user", "assistant", "assistant", None)[i % 4], f"﻿<|end|> </s> é🎉{i}" if i % 5 else None) for i in range(3000)]
    said += [(8, None, "assistant", "late"), (8, 1, "assistant", "x"), (8, 1, "assistant", "x")]
    turns = spark.createDataFrame(random.Random(2).sample(said, len(said)), "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(turns).collect()}
    for key in (7, 8):
        own = sorted(((t is not None, t or 0, r or "", x or "") for k, t, r, x in said if k == key))
        learned = "".join(x for *_, r, x in own if r == "assistant")
        assert found[key]["n_turns"] == len(own)
        assert found[key]["turns_sha256"] == _digest("".join(f"{r}\n{x}\n" for *_, r, x in own))
        assert (found[key]["loss_chars"], found[key]["loss_sha256"]) == (len(learned), _digest(learned))
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0

"""Corpus operators against brute force, the tokenizer libraries and odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logspan.llm import (
    byte_bpe,
    chat_format,
    components,
    decontaminate,
    exact_dedup,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
    token_files,
    vocab,
)

# Made-up texts: empty, white space of all kinds, marks, scripts, long runs.
ODD = [
    None, "", " ", "  a  b ", "a\tb\n\n c\r\n", "it's 'S don't ''s", "x 　y    z", "<|startoftext|>Hi<|endoftext|>",
    "<|STARTOFTEXT|> </s><unk>", "▁a▁ b", "漢字かな ok", "éa ≮ ΑΣ Σ İx ǅ", "123 4a", "\x00\x1c a", "a" * 3000,
    " " * 1_200_000 + "x", "\n" * 3000 + " y", "ab " * 2000, "🎉🎉 x🎉y",
]


def _docs(spark, texts, source="s"):
    """Extra columns bear the names of results."""
    rows = [(i, text, source, "mine", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, row long")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _prose(rng, words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_words_with_equal_hashes_stay_apart(spark):
    # Made-up words: the Thue-Morse sequence and its complement collide in any polynomial hash modulo 2**64.
    bits = [i.bit_count() & 1 for i in range(2048)]
    texts = ["".join(letters[b] for b in bits) for letters in ("ab", "ba")]
    path = vocab.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    rows = _by_id(byte_bpe.encode_and_decode(_docs(spark, texts), path).coalesce(1))
    assert [bytes(rows[i]["decoded"]) for i in range(2)] == [t.encode() for t in texts]
    encode = vocab.byte_encoding(open(path, "rb").read(), byte_bpe.PATTERN).encode_ordinary
    assert [np.frombuffer(rows[i]["ids"], np.uint32).tolist() for i in range(2)] == [encode(t) for t in texts]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark):
    path = vocab.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoding = vocab.byte_encoding(open(path, "rb").read(), byte_bpe.PATTERN)
    rows = _by_id(byte_bpe.decode(byte_bpe.encode(_docs(spark, ODD), path), path))
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        assert rows[i]["decoded"] == (text or "").encode()
        if len(text or "") < 1_000_000:  # the library itself fails on longer white space
            assert np.frombuffer(rows[i]["ids"], np.uint32).tolist() == encoding.encode_ordinary(text or "")


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = vocab.tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = _by_id(token_counts.count_tokens(_docs(spark, ODD), path))
    for i, text in enumerate(ODD):
        assert (rows[i]["n_bytes"], rows[i]["n_tokens"]) == (len((text or "").encode()), len(library.encode(text or "")))


def test_token_files_hold_the_ids_of_the_library_in_key_order(spark, scratch_dir):
    from tokenizers import Tokenizer

    path, texts = vocab.tokenizer_path("word_bpe_49k.json"), [t for t in ODD if len(t or "") < 1_000_000]
    library, out = Tokenizer.from_file(path), os.path.join(scratch_dir, "ids")
    token_files.write_token_files(_docs(spark, texts).orderBy(F.rand(1)), path, out, end_id=1, vocabulary=49_408)
    rows, start = _by_id(token_files.read_token_files(spark, out)), 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        assert (rows[i]["start"], rows[i]["n_tokens"], zlib.crc32(rows[i]["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_unpack_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_000, np.uint64).astype(np.uint32)
    packed = token_files.pack(ids[:65_536], bits)
    assert len(packed) == 65_536 * bits // 8
    for first, count in ((0, 65_536), (12_345, 99), (65_535, 1), (5, 0)):
        assert (token_files.unpack(packed, bits, first, count) == ids[first : first + count]).all()


def test_repeated_strings_are_removed_as_by_brute_force(spark):
    rng, length = random.Random(5), 266
    shared = [_prose(rng, n) for n in (40, 60, 90, 300)]
    texts = [_prose(rng, rng.randrange(80)) + rng.choice(shared)[rng.randrange(60) :] + _prose(rng, rng.randrange(80)) for _ in range(40)]
    texts += [texts[0], texts[0], "é" * 500, "x" * 266, "x" * 265, None, "", shared[3] * 2]
    starts = collections.Counter(t[i : i + length] for t in (((x or "").encode()) for x in texts) for i in range(len(t) - length + 1))
    rows = _by_id(repeats.remove_repeats(_docs(spark, texts), length))
    assert len(rows) == len(texts)
    for i, text in enumerate((x or "").encode() for x in texts):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if starts[text[at : at + length]] > 1:
                gone[at : at + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
        assert rows[i]["kept"] == bytes(np.frombuffer(text, np.uint8)[~gone[:-1]]), i
        assert [tuple(s) for s in rows[i]["spans"]] == list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def test_every_difference_is_covered():
    assert {(a - b) % repeats.COVER_PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.COVER_PERIOD))


def test_exact_groups(spark):
    docs = _docs(spark, ["a  b", "a\tb", None, "", " a b", "a\xa0b", "a b"])
    rows = _by_id(exact_dedup.exact_groups(docs))
    assert [rows[i]["keep_id"] for i in range(7)] == [0, 0, 2, 2, 4, 5, 0]
    assert [rows[i]["group_size"] for i in range(7)] == [3, 3, 2, 2, 1, 1, 3]
    assert rows[1]["text_sha256"] == hashlib.sha256(b"a b").hexdigest()
    same = spark.createDataFrame([(None, "t"), (7, "t"), (7, "t")], "doc_id long, text string")
    kept = [r["doc_id"] for r in exact_dedup.exact_groups(same).where("kept").collect()]
    assert kept == [7]


def test_fingerprints_and_groups_equal_brute_force(spark):
    from xxhash import xxh64_intdigest

    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one two", "one Two three"]
    for _ in range(12):
        words = _prose(rng, 300).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"

    def fingerprint(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found, root = [fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (found[i] ^ found[j]).bit_count() <= 3) for i in range(len(texts))]
    rows = _by_id(simhash.near_duplicates(_docs(spark, texts)))
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{f:016x}" for f in found]
    assert [rows[i]["component_id"] for i in range(len(texts))] == root
    assert sum(r["kept"] for r in rows.values()) == len(set(root))


def test_both_searches_connect_the_same_fingerprints():
    rng = np.random.default_rng(4)
    near = np.uint64(1) << rng.integers(0, 20, (400, 3)).astype(np.uint64)
    found = np.unique(np.bitwise_xor.reduce(near, axis=1) ^ (rng.integers(0, 9, 400).astype(np.uint64) << np.uint64(40)))

    def groups(links):
        parent = {int(f): int(f) for f in found}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            for x, y in zip(a.tolist(), b.tolist()):
                parent[max(top(x), top(y))] = min(top(x), top(y))
        return [top(int(f)) for f in found]

    assert groups(simhash.trees(found, 2)) == groups(simhash.flipped_trees(found, 2))


@pytest.mark.parametrize("distance", [2, 3, 5, 7])
def test_fingerprints_around_crowded_segments_still_meet(distance):
    rng = np.random.default_rng(distance)
    one = np.uint64(1)
    found = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    for _ in range(distance):
        found = np.concatenate([found, found[-120:] ^ one << rng.integers(0, 64, len(found[-120:])).astype(np.uint64)])
    found = np.unique(found)
    # Every third value of every segment is crowded, and so are some values next to it.
    crowded = {}
    for first, width in simhash._segments(distance):
        values = (found[::3] >> np.uint64(first)) & np.uint64((1 << width) - 1)
        crowded[first] = np.unique(np.concatenate([values, values[::2] ^ one]))
    keys, whose = simhash.meeting_keys(found, distance, crowded)
    held = collections.defaultdict(set)
    for key, value in zip(keys.tolist(), whose.tolist()):
        assert key not in held[value]
        held[value].add(key)
    near = [(a, b) for a in found.tolist() for b in found.tolist() if a < b and (a ^ b).bit_count() <= distance]
    assert len(near) > 100 and all(held[a] & held[b] for a, b in near)


def test_groups_stay_the_same_when_segments_and_stars_are_split(spark, monkeypatch):
    rng = random.Random(8)
    texts = []
    for _ in range(6):
        words = _prose(rng, 400).split()
        for _ in range(15):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "changed"
    docs = _docs(spark, texts)
    whole = {r["doc_id"]: (r["component_id"], r["kept"]) for r in simhash.near_duplicates(docs).collect()}
    monkeypatch.setattr(simhash, "SPLIT_FROM", 2)
    monkeypatch.setattr(components, "CENTRE_FROM", 2)
    monkeypatch.setattr(components, "CENTRES", 3)
    split = {r["doc_id"]: (r["component_id"], r["kept"]) for r in simhash.near_duplicates(docs).collect()}
    assert split == whole and len({c for c, _ in whole.values()}) < len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id a", "id - 1 b").union(spark.range(1).selectExpr("99L a", "98L b"))
    assert {r["node"]: r["root"] for r in components.components(links).collect()} == {**{i: 0 for i in range(1, 60)}, 99: 98}


def test_shards_share_the_mixture(spark):
    docs = spark.range(1003).selectExpr("id doc_id", "if(id % 5 = 0, null, repeat('é', int(id % 7))) text", "if(id % 3 = 0, 'big', if(id % 11 = 0, null, 'rest')) source")
    rows = sharding.interleaved_shards(docs, 10).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert sorted({len(s) for s in shards.values()}) == [100, 101] and len(shards) == 10
    for shard in shards.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
        assert abs(sum(r["source"] == "big" for r in shard) - 33.4) < 2
    assert {r["doc_id"]: r["size"] for r in rows}[6] == 16 + 12


def test_sources_of_one_row_spread_over_all_shards(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "'x' text", "if(id < 1000, 'big', concat('host', id)) source")
    rows = sharding.interleaved_shards(docs, 10).collect()
    single = collections.Counter(r["shard"] for r in rows if r["source"] != "big")
    assert len(single) == 10 and max(single.values()) < 150


def test_conversations_read_back_from_their_text(spark):
    turns = [
        (1, 2, "assistant", "two [INST] </s>"), (1, 1, "user", "<|end|> one <\\|"), (1, 3, "assistant", "three <\\\\/s>"), (1, 4, None, None),
        (2, None, "assistant", "é🎉<"), (2, 0, "assistant", "|turn|>"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat_format.format_conversations(df).select(
        "conv_id", "formatted", chat_format.turns_of(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("formatted"), F.col("learned")).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [
        ("user", "<|end|> one <\\|"), ("assistant", "two [INST] </s>"), ("assistant", "three <\\\\/s>"), ("", "")]
    assert rows[1]["learned"] == "two [INST] </s>three <\\\\/s>" and rows[2]["learned"] == "é🎉<|turn|>"
    assert "</s>" not in rows[1]["formatted"] and rows[1]["formatted"].count(chat_format.TURN) == 3


def test_leaks_are_found_and_near_misses_are_not(spark):
    rng = random.Random(8)
    items = [(i, _prose(rng, 20 + i), _prose(rng, 3 + i % 5)) for i in range(30)] + [(98, "", ""), (99, "tiny item", "")]
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    half = " ".join(items[3][1].split()[:10])
    texts = [
        _prose(rng, 500) + " " + items[3][1].upper() + ".\n" + items[3][2] + " " + _prose(rng, 700),
        _prose(rng, 40) + " " + half + " " + _prose(rng, 40), _prose(rng, 900), None, "", items[5][1] + " " + _prose(rng, 200),
        "a Tiny, item!",
    ]
    found = decontaminate.find_leaks(_docs(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 3), (6, 99)}
    assert decontaminate.find_leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0
    left = {r["doc_id"] for r in decontaminate.drop_leaks(_docs(spark, texts), benchmark).collect()}
    assert left == set(range(len(texts))) - {r["doc_id"] for r in found}
    assert decontaminate.drop_leaks(_docs(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_quality_agrees_with_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = quality.score_quality(docs).join(labels, "doc_id").select((F.col("junk") >= 0.5).alias("junk"), "quality", "toxic", "kept").collect()
    assert np.mean([r["junk"] == (r["quality"] == 0) for r in rows]) > 0.98
    clean = [r["kept"] for r in rows if r["quality"] == 1 and r["toxic"] == 0]
    assert np.mean(clean) > 0.99


def test_judged_documents_teach_abuse_in_any_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    judged = labels.where(~held_out).select("doc_id", F.col("toxic").alias("abusive"))
    rows = quality.score_quality(docs, judged).join(labels.where(held_out), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    caught = {r["lang"]: r["share"] for r in rows.where("toxic = 1").groupBy("lang").agg(F.avg((F.col("abuse") >= 0.5).cast("int")).alias("share")).collect()}
    assert len(caught) == 4 and min(caught.values()) > 0.75
    assert rows.where("toxic = 0 AND quality = 1").agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.985


def test_length_does_not_decide_about_quality(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    judged = labels.select("doc_id", F.col("toxic").alias("abusive"))
    texts = collections.defaultdict(list)
    for r in docs.join(labels, "doc_id").where("text IS NOT NULL").orderBy("doc_id").collect():
        texts[r["lang"], r["quality"], r["toxic"]].append(r["text"])

    def joined(parts, words):
        """A made-up long text from short ones."""
        out, n = [], 0
        for part in itertools.cycle(parts):
            if n >= words:
                return "\n".join(out)
            out.append(part)
            n += len(part.split())

    rng, long = random.Random(5), []
    for lang in ("en", "de", "fr", "es"):
        clean, toxic = texts[lang, 1, 0], texts[lang, 1, 1]
        for words in (20_000, 20_000, 150_000):
            long.append((joined(rng.sample(clean, len(clean)), words), lang, True))
        long.append((joined(toxic, 20_000), lang, False))
    # One abusive part in a long clean text counts too.
    long.append((joined(texts["en", 1, 0], 20_000) + "\n" + joined(texts["en", 1, 1], 1000), "en", False))
    added = spark.createDataFrame([(-1 - i, text, lang) for i, (text, lang, _) in enumerate(long)], docs.schema)
    rows = _by_id(quality.score_quality(docs.union(added), judged).where("doc_id < 0"))
    assert [rows[-1 - i]["kept"] for i in range(len(long))] == [kept for _, _, kept in long]


def test_no_judgements_change_nothing(spark):
    texts = ["The " + ". The ".join(_prose(random.Random(i), 12) for _ in range(5)) + "." for i in range(8)]
    none = spark.createDataFrame([], "doc_id long, abusive int")
    assert all(r["kept"] for r in quality.score_quality(_docs(spark, texts), none).collect())


def test_empty_tables_give_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    assert repeats.remove_repeats(docs).count() == 0
    assert exact_dedup.exact_groups(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert sharding.interleaved_shards(docs, 4).count() == 0
    assert quality.score_quality(docs).count() == 0
    assert byte_bpe.encode(docs, vocab.tokenizer_path("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(docs, vocab.tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_decisions_stay_with_their_rows_when_files_are_split_anew(spark, data_root, scratch_dir):
    import corpus_pipeline

    rng = random.Random(12)
    texts = [_prose(rng, 200) for _ in range(12)]
    path = os.path.join(scratch_dir, "docs")
    spark.createDataFrame([(i, texts[i % 12]) for i in range(24)], "doc_id long, text string").repartition(8).write.parquet(path)
    docs = spark.read.parquet(path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    kept = corpus_pipeline.drop_near_copies(spark, docs, f"{data_root}/sf0.001")
    try:
        spark.conf.set(setting, "600")
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(12))
    finally:
        spark.conf.set(setting, before)


def test_pipeline_stages_keep_clean_rows_and_their_columns(spark, data_root, scratch_dir):
    import corpus_pipeline

    rng = random.Random(11)
    text = "The " + ". The ".join(_prose(rng, 12) for _ in range(20)) + "."
    rows = [(None, text, "a"), (3, text, "b"), (3, text, "c"), (4, None, None), (5, text + " more", "d")]
    spark.createDataFrame(rows, "doc_id long, text string, kept string").write.parquet(os.path.join(scratch_dir, "docs"))
    docs = spark.read.parquet(os.path.join(scratch_dir, "docs"))
    tables = f"{data_root}/sf0.001"
    kept = {name: stage(spark, docs, tables) for name, stage in corpus_pipeline.STAGES[:4]}
    assert all(df.columns == docs.columns for df in kept.values())
    assert [df.count() for df in kept.values()] == [4, 3, 2, 5]
    assert corpus_pipeline.encode_documents(spark, docs, tables).count() == 5

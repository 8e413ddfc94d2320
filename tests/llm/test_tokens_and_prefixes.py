"""Token files, token alignment and prefix tries against the libraries and brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import io
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelfold.llm.alignment import align_tokens
from panelfold.llm.byte_bpe import ByteTokens
from panelfold.llm.jobs import byte_tokenizer, piece_model
from panelfold.llm.prefix_trie import gather_turns, prefix_trie
from panelfold.llm.token_files import PlaneReader, PlaneWriter, from_planes, read_tokens, to_planes, write_tokens

# Made-up texts, odd ones included.
ODD = [None, "", " ", "x ", " x", "a  b\n c", "a ▁ b", "<|endoftext|> it's<|endoftext|>", "\x00é😀 z", "word " * 3000, "long" * 5000]
ODD += ["naïve 東京タワー to the tower", "same text", "same text"]


def documents(spark, texts):
    # The other columns clash with those that the operators add.
    schema = "doc_id long, text string, ids string, row string, pairs string"
    return spark.createDataFrame([(i, t, "old", "old", "old") for i, t in enumerate(texts)], schema)


def test_byte_tokens_equal_the_library():
    library = Tokenizer.from_str(byte_tokenizer())
    for special in (True, False):
        library.encode_special_tokens = not special
        tokens = ByteTokens(byte_tokenizer(), special)
        assert tokens.merger is not None
        # The last text has more white space in a row than the faster library can split.
        for text in [t or "" for t in ODD] + [" " * 3_000_000 + "x"]:
            assert tokens.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("width", [1, 8])
def test_planes_round_trip(width):
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 1000):
        ids = rng.integers(0, 1 << 17, n).astype("<u4")
        assert (from_planes(to_planes(ids, width), n, width) == ids).all()
    texts = [rng.integers(0, 50_000, n).astype("<u4") for n in (3, 0, 250, 64, 1)]
    out = io.BytesIO()
    writer = PlaneWriter(out, width, block_ids=64)
    for doc_id, ids in zip((None, -5, 7, 7, 9), texts):
        writer.add(doc_id, ids)
    writer.close()
    reader = PlaneReader(out)
    found = list(reader.documents())
    assert [d for d, _, _ in found] == [None, -5, 7, 7, 9]
    assert [ids for _, _, ids in found] == [t.tobytes() for t in texts]
    everything = np.concatenate(texts)
    for start, end in ((0, 318), (60, 70), (64, 128), (317, 318), (5, 5)):
        assert (reader.ids(start, end) == everything[start:end]).all()


def test_cut_off_file_is_refused():
    out = io.BytesIO()
    PlaneWriter(out).close()
    with pytest.raises(ValueError):
        PlaneReader(io.BytesIO(out.getvalue()[:-1]))


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    library = Tokenizer.from_str(byte_tokenizer())
    df = documents(spark, ODD).unionByName(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    write_tokens(df.repartition(3), f"{tmp_path}/some", byte_tokenizer(), end_id=2, file_ids=2000)
    found = sorted(read_tokens(spark, f"{tmp_path}/some").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *range(len(ODD))]
    start = 0
    for row, text in zip(found, ["no id", *ODD]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert spark.read.parquet(f"{tmp_path}/some/files").count() > 2
    write_tokens(df.limit(0), f"{tmp_path}/none", byte_tokenizer())
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0


def ends(pieces):
    return np.cumsum([len(p) for p in pieces]).tolist()


def aligned_by_hand(texts):
    """What the operator returns for each text, token by token."""
    a_tokens = ByteTokens(byte_tokenizer(), special=False)
    b_tokens = SentencePieceProcessor(model_proto=piece_model())
    piece = lambda i: bytes([int(b_tokens.id_to_piece(i)[3:5], 16)]) if b_tokens.is_byte(i) else b_tokens.id_to_piece(i).replace("▁", " ").encode()
    rows, links = [], []
    for text in texts:
        a = a_tokens.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        a_bytes, b_bytes = [a_tokens.octets[i] for i in a], [piece(i) for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        cuts = sorted(set(a_ends) & set(b_ends))
        group = lambda ids, at, low, high: ",".join(str(i) for i, e in zip(ids, at) if low < e <= high)
        groups = ";".join(f"{group(a, a_ends, x, y)}|{group(b, b_ends, x, y)}" for x, y in zip([0, *cuts], cuts))
        over = [
            (i, j)
            for i, x, m in zip(a, a_ends, a_bytes)
            for j, y, n in zip(b, b_ends, b_bytes)
            if x - len(m) < y and y - len(n) < x
        ]
        links.append(over)
        rows.append((len(a), len(b), len(cuts), len(over), hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    counts = Counter(pair for over in links for pair in over)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (*row[:4], sum(counts[p] == best[p[1]] for p in over), sum(counts[p] for p in over), row[4]) for row, over in zip(rows, links)
    ]


@pytest.mark.parametrize("most_sent", [1 << 20, 20, 0])
def test_alignment_equals_brute_force(spark, most_sent):
    # The text of 1500 words enters the merge as several sections.
    texts = [t[:3000] if t else t for t in ODD] + [" ".join(np.random.default_rng(2).choice(["tower", "naïve,", "isn't", "42"], 1500))]
    found = align_tokens(documents(spark, texts), byte_tokenizer(), piece_model(), most_sent=most_sent).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == aligned_by_hand(texts)


def test_alignment_of_no_documents(spark):
    assert align_tokens(documents(spark, ODD).limit(0), byte_tokenizer(), piece_model()).count() == 0
    (row,) = align_tokens(documents(spark, [None]), byte_tokenizer(), piece_model()).collect()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "")


def trie_by_hand(conversations):
    members, children, ended = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ended[turns].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(node[-1][1]) * (len(members[node]) - 1) if node else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node], digest(ended[node]))
        for node, ids in members.items()
    }


def test_prefix_trie_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Made-up turns; few different ones, so that prefixes of all lengths are shared.
    talk = lambda n: tuple((("user", "assistant")[i % 2], "ab é"[rng.integers(0, 2) :]) for i in range(n))
    conversations = [(int(i), talk(rng.integers(0, 12))) for i in rng.permutation(200)]
    conversations += [(1000 + i, (("user", "hi"), ("", ""))) for i in range(300)] + [(2000, (("user", "x" * 100_000),) * 40)]
    df = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>")
    monkeypatch.setattr("panelfold.llm.prefix_trie.IDS_PER_PIECE", 7)
    assert {tuple(r) for r in prefix_trie(df).collect()} == trie_by_hand(conversations)
    assert prefix_trie(df.limit(0)).count() == 0


def test_trie_of_odd_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (2, 0, "", ""), (None, 0, "", "")]
    df = gather_turns(spark.createDataFrame([(*r, "old") for r in rows], "conv_id long, turn long, role string, text string, name string"))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in df.collect()}
    assert turns == {1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", "")], None: [("", "")]}
    found = {(r.depth, r.conv_id, r.n_convs) for r in prefix_trie(df).collect()}
    assert found == {(0, 1, 3), (1, 1, 3), (2, 1, 1), (3, 1, 1)}
    none = spark.createDataFrame([(4, None), (3, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    (root,) = prefix_trie(none).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())

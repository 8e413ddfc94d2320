"""Training-data operators against brute force, round trips and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import models

import corpus_pipeline
from panelfold.llm import chats, fingerprints, likelihood, mixing, quality, toxicity
from panelfold.llm.jobs import piece_model
from panelfold.llm.near_duplicates import near_duplicates
from panelfold.llm.sentencepieces import encode_and_decode
from panelfold.llm.token_counts import count_tokens, pieces_of
from panelfold.llm.vector_search import top_k
from panelfold.llm.words import LETTERS_ONLY, split_words

# Made-up texts, odd ones included.
ODD = [None, "", " ", "x ", "a  b\n c ▁d", "<s> </s>", "\x00é😀", "word " * 3000, "long" * 5000, "same text", "same text"]
SCHEMA = "doc_id long, text string, ids string, source string"
WORDS = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def documents(spark, texts):
    # The column ``ids`` clashes with one that an operator adds.
    return spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_encoding_equals_the_library(spark):
    processor = SentencePieceProcessor(model_proto=piece_model())
    rows = encode_and_decode(documents(spark, ODD), piece_model()).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = processor.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == processor.decode(ids)


def test_token_counts_equal_the_library(spark):
    pieces = pieces_of(piece_model())
    model = models.Unigram(pieces, 0, byte_fallback=True)
    for row in count_tokens(documents(spark, ODD), pieces).collect():
        text = row.text or ""
        assert row.n_tokens == (len(model.tokenize("▁" + text.replace(" ", "▁"))) if text else 0)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(0, 0.3, 6).round(1).tolist() for i in range(300)}  # rounding makes ties
    rows = [*vectors.items(), (300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [float("inf")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(df, df.where("vec_id % 20 = 0"), k=7, block_rows=70, query_rows=6).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    for query in range(0, 300, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:7]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert got == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    assert top_k(df.limit(0), df.limit(0)).count() == 0


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks.
    rows = [
        (1, 1, "assistant", r"</s>[\INST] [\\/INST] ["),
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (2, 0, "assistant", "first"),
        (2, None, None, None),
        (3, 0, "system", ""),
        (3, 1, "user", "q"),
        (3, 2, "assistant", "a"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {
        r.conv_id: r
        for r in chats.format_chats(df)
        .select("conv_id", "state", chats.read_turns(F.col("formatted")).alias("t"), chats.trained_text(F.col("segments")).alias("l"))
        .collect()
    }
    assert [tuple(t) for t in found[1].t] == [("user", rows[1][3]), ("assistant", rows[0][3])]
    assert found[1].l == rows[0][3]
    assert [tuple(t) for t in found[2].t] == [("", ""), ("assistant", "first")]
    assert {k: r.state for k, r in found.items()} == {1: "answered", 2: chats.REJECTED, 3: "answered"}


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 200).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:100] + ["new"] + base[101:]), " ".join(base[:150]), " ".join(base[:170])]
    texts += [prose(s, 60) for s in range(2, 12)] + [None, "", "one two", "one two", "one"]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)) if w) for w in ((t or "").split() for t in texts)]
    same = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b) > 0
    links = {i: {j for j in range(len(sets)) if j != i and same(sets[i], sets[j])} for i in range(len(sets))}

    def least(i):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        return min(seen)

    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (least(i), len(links[i])) for i in links}
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_stages_keep_documents_with_null_or_shared_ids(spark):
    # Made-up ids and texts; the first and the last text are the same.
    rows = [(None, prose(1, 50)), (None, prose(2, 50)), (7, prose(3, 50)), (7, prose(4, 90)), (3, prose(1, 50))]
    df = spark.createDataFrame([(i, t, None, "a") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == set(rows[1:]) and kept.count() == 4
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "").collect()
    # The mix takes one and a half times all words.
    assert {(r.doc_id, r.text) for r in mixed} == set(rows[1:]) and len(mixed) > 4


def test_repeated_rows_are_documents_of_their_own(spark):
    base = prose(6, 100)
    rows = [(1, base), (1, base), (2, base + " more"), (None, base), (3, prose(7, 100)), (3, "another text with this id")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.class_id, r.n_links) for r in near_duplicates(df).collect()), key=str)
    assert found == [(1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 0), (3, 3, 0), (None, 1, 3)]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("panelfold.llm.near_duplicates.BLOCK_TEXTS", 8)
    base = prose(8, 200).split()
    # One word is replaced in each, so that any two have a similarity of 0.9 or more; one text is very long.
    texts = [" ".join([*base[: 5 * i], f"new{i}", *base[5 * i + 1 :]]) for i in range(30)] + [prose(9, 100_000)]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {**{i: (0, 29) for i in range(30)}, 30: (30, 0)}


def test_stages_keep_columns_with_clashing_names(spark):
    rows = [(i, prose(i % 3, 50), None, "a", f"row {i}", i, i + 1, i + 2) for i in range(6)]
    df = spark.createDataFrame(rows, SCHEMA + ", _row string, _key int, _copies int, class_id int")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert {tuple(r) for r in kept.collect()} == set(rows[:3])
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "").collect()
    assert {tuple(r) for r in mixed} == set(rows[:3]) and len(mixed) > 3


def test_fingerprints(spark):
    texts = [prose(1, 400), prose(2, 400), None, "", "short", prose(1, 400)]
    texts.append(texts[0][:1000] + texts[1][1000:])
    df = documents(spark, texts)
    ranks = fingerprints.entropy_ranks(df)
    printed = df.select("doc_id", fingerprints.fingerprint(F.col("text"), ranks).alias("p"))
    prints = {r.doc_id: bytes(r.p) for r in printed.collect()}
    assert prints[0] == prints[5] != prints[1]
    assert prints[2] == prints[3] == b"" and prints[4]
    assert fingerprints.likeness(prints[0], prints[1]) < 0.2 < 0.4 < fingerprints.likeness(prints[0], prints[6]) < 1


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [None, "a", "b", "c"][i % 4], int(s)) for i, s in enumerate(rng.integers(0, 300, 2000))]
    rows += [(5000 + i, "a", 50) for i in range(1000)] + [(9000, "b", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.repeating_weights(df)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, None: 3}
    mixed = mixing.mix_sources(df, weights).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 2).all()
    per = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source", dropna=False)
    assert (per.taken.sum() / per.target.first() - 1).abs().max() < 0.01
    assert per.target.first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    again = mixing.mix_sources(df.repartition(7), weights).toPandas()
    assert mixed.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()


def test_few_documents_come_close_to_their_target(spark):
    # One document holds a third of its source's words.
    rows = [(i, "a", 10 + i) for i in range(40)] + [(100, "a", 600), (101, "b", 7)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(df, mixing.repeating_weights(df)).toPandas()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.source).sum()
    assert mixed.copies.between(0, 2).all()
    assert (taken - mixed.groupby("source").target.first()).abs().max() <= 10
    assert mixing.mix_sources(df.limit(0), mixing.repeating_weights(df)).count() == 0


def labelled(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_held_out_accuracy(spark, data_root, label):
    docs, labels = labelled(spark, data_root)
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    if label == "quality":
        score = quality.quality(F.col("text"), quality.train_quality(docs, labels.where(~held)))
    else:
        score = toxicity.toxicity(F.col("text"), toxicity.train_toxicity(docs, labels.where(~held)))
    rows = docs.where(held).select("doc_id", score.alias("score")).join(labels, "doc_id").toPandas()
    assert ((rows.score >= 0.5) == (rows[label] == 1)).mean() > 0.96


def test_classifiers_take_odd_rows(spark):
    df = documents(spark, ODD)
    labels = spark.createDataFrame([(0, 1, None), (4, 0, 1), (7, None, 0)], "doc_id long, quality int, toxic int")
    for docs in (df, df.limit(0)):
        for score in (
            quality.quality(F.col("text"), quality.train_quality(docs, labels)),
            toxicity.toxicity(F.col("text"), toxicity.train_toxicity(docs, labels)),
        ):
            scores = [r.s for r in df.select(score.alias("s")).collect()]
            assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_quality_without_labels_is_even():
    x = np.random.default_rng(4).normal(0, 1, (50, quality.SIZE + 3))
    network = quality.train(x[:0], np.zeros(0, int))
    assert (network.scores(x) == 0.5).all()


def test_likelihood_prefers_word_order(spark):
    ordered = " ".join(["red green blue black white"] * 40)
    shuffled = " ".join(np.random.default_rng(5).permutation(ordered.split()))
    df = documents(spark, [ordered] * 60 + [None, ""])
    model = likelihood.train_masked_model(df, passes=3)
    found = {r.doc_id: r for r in likelihood.pseudo_likelihood(documents(spark, [ordered, shuffled, None]), model).collect()}
    assert found[0].n_words == found[1].n_words == 200 and found[2].n_words == found[2].log_likelihood == 0
    assert found[0].log_likelihood > found[1].log_likelihood + 20


def test_likelihood_learns_from_a_single_word(spark):
    df = documents(spark, ["alone", "", None])
    before, after = (
        likelihood.pseudo_likelihood(df, likelihood.train_masked_model(df, **options)).where("doc_id = 0").first().log_likelihood
        for options in ({"passes": 0}, {})
    )
    assert after > before


def test_every_rare_word_has_its_own_likelihood(spark):
    # Made-up words: 1000 frequent ones fill the tokens, "r..." occur 1 to 4 times, "unseen..." never.
    rare = {f"r{i}": 1 + i % 4 for i in range(400)}
    texts = [" ".join(f"f{i}" for i in range(1000))] * 5 + [" ".join([w] * n) for w, n in rare.items()]
    model = likelihood.train_masked_model(documents(spark, texts))
    asked = [*rare, *(f"unseen{i}" for i in range(100))]
    found = {asked[r.doc_id]: r.log_likelihood for r in likelihood.pseudo_likelihood(documents(spark, asked), model).collect()}
    hashes = split_words(pa.array(asked), LETTERS_ONLY).hashes
    of_class = {}
    for word, h in zip(asked, hashes):
        of_class.setdefault(int(h) % likelihood.SHARED, []).append(word)
    for words in of_class.values():
        # Alone in a text, words of one class differ by their counts only.
        base = [found[w] - np.log(rare.get(w, 1)) for w in words]
        assert base == pytest.approx([base[0]] * len(base), abs=1e-5)
    assert len(found) == len(asked)


def test_digests_are_of_plain_bytes(spark):
    row = encode_and_decode(documents(spark, ["hello"]), piece_model()).select(F.sha2("ids", 256).alias("d"), "ids").first()
    assert row.d == hashlib.sha256(row.ids).hexdigest()


def test_prefixes_follow_from_the_threshold_alone():
    from panelfold.llm.near_duplicates import FULL_LABEL, TREES, prefix_length

    for threshold in (0.5, 0.8, 0.95):
        length = prefix_length(threshold, 0.999)
        met = [1 - (1 - threshold**n) ** TREES for n in (length, length + 1)]
        assert length == 1 or met[0] >= 0.999
        assert length == FULL_LABEL or met[1] < 0.999
    assert prefix_length(0.8, 0.999) == 7 and prefix_length(1.0, 0.999) == FULL_LABEL

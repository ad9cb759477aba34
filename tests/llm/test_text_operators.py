"""Operators on documents, on small made-up tables: nulls, empty and long texts, repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from learnlytics.llm import (chunk_encoder, contextual_pii, hash_ring, line_rules, mixture_packing,
                             near_duplicates, piece_tokenizer, rule_ensemble)
from learnlytics.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]
PROSE = " ".join(WORDS[:60]) + "."


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", f"s{len(t or "") % 3}", len(t or "")) for i, t in texts], schema)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, null and repeated ids, a long text, a clashing column."""
    texts = [(1, None), (2, ""), (None, PROSE), (3, PROSE), (3, PROSE), (4, " \n\t"), (5, "word"),
             (6, " ".join(WORDS * 50)), (7, "one two\n\nthree  four é 日本 \x85 x")]
    return table(spark, texts)


def plain_counts(text):
    """The counts of line_statistics in plain Python."""
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(full) - len(set(full)), len(covered))


def test_quality_counts_equal_plain_python(spark, odd):
    repeated = " ".join(WORDS[:10] + WORDS[:9] + WORDS[20:40])
    more = table(spark, [(10, repeated), (11, "a b\na b\n \na b $$ | x"), (12, "a " * 30)])
    rows = line_rules.quality_report(odd.unionAll(more)).collect()
    texts = [r.text for r in odd.unionAll(more).collect()]
    assert [tuple(r[1:6]) for r in rows] == [plain_counts(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)


def test_lines_are_cleaned_and_lossy_documents_rejected(spark):
    menu = "Home | News | Shop | Help | More"
    noisy = " ".join(w + "$$$" for w in WORDS[:40])
    docs = table(spark, [(1, f"{menu}\n{PROSE}\nAll rights reserved."), (2, f"{noisy}\nshort end")])
    kept = line_rules.clean_documents(docs)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text, r.n_chars) for r in kept.collect()] == [(1, PROSE, len(PROSE))]
    assert line_rules.clean_documents(docs.limit(0)).count() == 0


def test_shards_are_full_and_gapless(spark, odd):
    docs = odd.unionAll(table(spark, [(i, "same") for i in [9] * 300 + list(range(100, 400))]))
    rows = hash_ring.assign_shards(docs, shards=7, nodes=8).collect()
    assert len(rows) == docs.count()
    by_shard = Counter(r.shard for r in rows)
    assert max(by_shard.values()) - min(by_shard.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in by_shard.items() for i in range(n)}
    assert hash_ring.assign_shards(docs.limit(0), shards=7).count() == 0


def test_growing_the_ring_moves_few_rows(spark):
    docs = table(spark, [(i, str(i)) for i in range(4000)])
    at = [{r.doc_id: r.shard for r in hash_ring.assign_shards(docs, shards=n, nodes=64).collect()} for n in (8, 9)]
    assert sum(at[0][i] != at[1][i] for i in at[0]) < 0.5 * len(at[0])


def test_rules_learn_symbol_noise(spark):
    rng = np.random.default_rng(0)
    texts = [(i, " ".join(rng.choice(WORDS, 40)) if i % 2 else " ".join(w + "%%%" for w in rng.choice(WORDS, 40)))
             for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    rows = rule_ensemble.score_report(table(spark, texts), labels).collect()
    assert {r.held_out for r in rows} == {zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows} == {True, False}
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.held_out)


def test_scores_without_labels_and_with_odd_rows(spark, odd):
    labels = spark.createDataFrame([(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    rows = rule_ensemble.score_report(odd, labels).collect()
    assert len(rows) == odd.count() and all(r.score == 0.5 for r in rows)
    assert rule_ensemble.keep_good(odd, labels, limit=0.5).count() == odd.count()


@pytest.mark.parametrize("known", [[], [(3, 1, 0)], [(3, 0, 0), (5, 0, 0)]])
def test_all_documents_stay_without_both_labels(spark, odd, known):
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    kept = rule_ensemble.keep_good(odd, labels)
    assert kept.columns == odd.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd.collect()))


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("task_shingles", [20_000_000, 3000])
def test_near_duplicates_equal_brute_force(spark, odd, task_shingles):
    rng = np.random.default_rng(1)
    texts, base = [], rng.choice(WORDS, 120)
    for i in range(60):  # copies with ever more words replaced
        copy = base.copy()
        copy[rng.integers(0, 120, i // 8)] = "new"
        texts.append((1000 + i, " ".join(copy)))
    texts += [(2000 + i, " ".join(rng.choice(WORDS, 50))) for i in range(30)]
    docs = odd.where("doc_id != 3").unionAll(table(spark, texts))
    sets, root = {}, {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()}
        root[r.doc_id] = r.doc_id
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    rows = near_duplicates.near_duplicates(docs, 3, 85, task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in sets}


def test_one_document_of_a_group_stays(spark, odd):
    kept = near_duplicates.keep_one(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7]


# The addresses and numbers below are made up for the tests.
PII = "Mail a.b@mail.example.com or +1 (555) 555-0100, from 10.0.0.1 with 4539 1488 0343 6467."


def test_checked_formats():
    found = [(PII[s:e], k) for s, e, k in contextual_pii.checked_spans(PII)]
    assert found == [("a.b@mail.example.com", "email"), ("+1 (555) 555-0100", "phone"), ("10.0.0.1", "ip"),
                     ("4539 1488 0343 6467", "card")]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(2)
    for _ in range(2000):
        text = "".join(rng.choice(list("a@.-1 "), 12))
        assert [m.span() for m in email.finditer(text)] == [
            (s, e) for s, e, k in contextual_pii.checked_spans(text) if k == "email"]
    assert contextual_pii.checked_spans("1" * 100_000 + "@" * 1000) == []


def test_contexts_reveal_unseen_numbers(spark, odd):
    seeds = [(300 + i, f"please call +1 555 010 {1000 + i} today") for i in range(20)]
    docs = odd.unionAll(table(spark, [*seeds, (50, "please call 555 0199 today"), (51, "item no 555 0199 222 sold")]))
    rows = {r.doc_id: r for r in contextual_pii.pii_report(docs).collect()}
    assert rows[50].spans == "phone:12:20" and rows[50].n_phone == 0 and rows[51].spans == ""
    assert rows[300].base_sha256 == hashlib.sha256(b"phone:12:27").hexdigest() and rows[301].n_phone == 1
    masked = contextual_pii.mask_pii(docs.unionAll(table(spark, [(60, PII)])))
    assert masked.columns == docs.columns and masked.count() == docs.count() + 1
    assert masked.where("doc_id = 60").first().text == "Mail <email> or <phone>, from <ip> with <card>."


def assert_gapless(rows, sequence):
    places = sorted((r.sequence_id * sequence + r.offset, r.length) for r in rows)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(r.offset + r.length <= sequence for r in rows)


@pytest.mark.parametrize("shares", [None, {"s9": 1, "s1": 3}])
def test_every_source_keeps_to_its_share(spark, shares):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, "a " * int(rng.integers(0, 300)), f"s{i % 40}") for i in range(4000)],
                                 "doc_id long, text string, source string").repartition(5)
    rows = mixture_packing.pack_documents(docs, path, shares, sequence=128, block_tokens=5000).collect()
    assert_gapless(rows, 128)
    totals, served = Counter(), Counter()
    for r in rows:
        totals[r.source] += r.length
    weights = shares or totals
    filled = 0
    # Every source is within a piece of its target at every point, until one runs out.
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        served[r.source] += r.length
        filled += r.length
        if any(served[source] == totals[source] for source in weights):
            break
        assert all(abs(served[source] - filled * w / sum(weights.values())) <= 128 * (1 + len(weights) * w / sum(
            weights.values())) for source, w in weights.items())
    assert filled > 0.9 * sum(totals[source] for source in weights) if shares is None else filled > 5000


def test_documents_of_very_many_sources_stay_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat(' a', IF(id % 1000 = 7, 799, CAST(id % 9 AS INT))) AS text", "CONCAT('host', id) AS source")
    rows = mixture_packing.pack_documents(docs, path).collect()
    assert_gapless(rows, 2048)
    pieces = Counter(r.doc_id for r in rows)
    assert len(pieces) == 20_000 and max(pieces.values()) <= 2
    long_docs = sorted(r.sequence_id for r in rows if r.doc_tokens == 800 and r.start == 0)
    assert len(set(long_docs)) > 10  # spread over the sequences, not in a row


def test_packed_pieces_give_the_documents_back(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = odd.where("doc_id != 3").unionAll(table(spark, [(20, "  a   b \n c  "), (21, "x\x00 \x00y don't"), (22, "end.  <|endoftext|> Next,<|endoftext|>"),
                                                          (23, "Ñandú ... naïve, it's 3.5 ǅ ɐ ª² a.,b\n c.\nD\xa0e \u2028 f")]))
    rows = mixture_packing.pack_documents(docs, path, sequence=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc in docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc.doc_id)
        assert sum(n for _, n, _ in pieces) == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in pieces)
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert mixture_packing.pack_documents(docs.limit(0), path).count() == 0


def test_latin_words_are_merged_without_splitting_texts_anew():
    """Made-up words with every Latin character, marks and line breaks have the tokenizer's own ids."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder, slow = Tokenizer.from_file(path), mixture_packing.ByteTokenizer(path), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            slow.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder._tokenizer = Recorder()
    texts = [f"First a{c}1{c}.{c}\n{c}{c}b it's{c} {c}x end.\n\nNext***" for c in map(chr, range(0x250))]
    assert [x.tolist() for x in encoder.encode(texts)] == [
        x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert all(text == "First" or " " in text.strip(" ") or "  " in text for text in slow)


def test_chunks_are_encoded_once_until_forgotten():
    asked = []
    encoder = chunk_encoder.ChunkEncoder(lambda new: asked.extend(new) or [[len(c)] * len(c) for c in new], keep=3)
    for texts in ([["a", "bb", "a"], [], ["bb", ""]], [["bb", "ccc"]], [["dddd", "bb"]], [["a", "ccc"]]):
        assert [x.tolist() for x in encoder.encode(texts)] == [[len(c) for c in t for _ in c] for t in texts]
    assert asked.count("bb") == 1 and asked.count("a") == 2


def test_pieces_equal_sentencepiece(spark, odd):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    peer = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = odd.unionAll(table(spark, [(20, "  a    b  "), (21, "<s> ▁x 😀 ́"), (22, " ")]))
    texts = [r.text or "" for r in docs.collect()]
    rows = piece_tokenizer.encode_documents(docs, path).collect()
    assert [r.ids for r in rows] == peer.encode(texts)
    assert [r.round_trip for r in rows] == ["▁" not in t for t in texts]
    assert not any(r.n_differing for r in rows)
    whole = piece_tokenizer.rebuild(piece_tokenizer.read_model(path))
    assert [whole.encode(t).ids for t in texts] == peer.encode(texts)
    assert [whole.decode(i) for i in peer.encode(texts[:8])] == texts[:8]


@pytest.mark.parametrize("tidy", [False, True])
def test_unigram_pieces_equal_sentencepiece(spark, scratch_dir, tidy):
    """A small made-up unigram model with byte fallback, with and without removal of extra spaces."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    special = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    special += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    scores = {"▁": -3, "a": -4, "b": -4.1, "ab": -5, "▁ab": -5.5, "ba": -6.3, "abb": -7, "▁a": -6, "é": -6.1, ".": -4.2}
    for piece, score, kind in special + [(p, float(x), 1) for p, x in scores.items()]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = tidy
    path = scratch_dir + "/unigram.model"
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    texts = ["abba ab  baab.", " a é ü", "", "bab 日", "ab " * 500]
    rows = piece_tokenizer.encode_documents(table(spark, enumerate(texts)).coalesce(1), path).collect()
    assert [r.ids for r in rows] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert not any(r.n_differing for r in rows)


def test_remembered_results_are_bounded():
    known = chunk_encoder.Remembered(len, keep=3)
    assert [known["a" * n] for n in range(9)] == list(range(9)) and len(known) <= 4

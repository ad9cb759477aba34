"""SentencePiece models on the tokenizers library.

The model file's protobuf gives pieces, scores and normaliser settings; from them the
normaliser, the word marker, the unigram or BPE model and the byte fallback are rebuilt.
All ids are the rebuilt tokenizer's. Every new word is also encoded by sentencepiece itself,
and each document tells how many of its words differ.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.chunk_encoder import ChunkEncoder
from learnlytics.llm.worker_memory import kept

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def read_model(path: str):
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    return proto


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best third piece first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-score, len(found), (left, right)))
    return [pair for _, _, pair in sorted(found)]


def rebuild(proto):
    """A tokenizers.Tokenizer for the model; it expects and returns text as sentencepiece does."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    kinds = {p.piece: p.type for p in proto.pieces}
    if proto.trainer_spec.model_type == UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in proto.pieces],
                               unk_id=proto.trainer_spec.unk_id,
                               byte_fallback=proto.trainer_spec.byte_fallback)
    elif proto.trainer_spec.model_type == BPE:
        plain = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        model = models.BPE({p.piece: i for i, p in enumerate(proto.pieces)}, _merges(plain),
                           unk_token=proto.pieces[proto.trainer_spec.unk_id].piece,
                           fuse_unk=True, byte_fallback=proto.trainer_spec.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(model)
    spec = proto.normalizer_spec
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])])
    user = [AddedToken(p, normalized=False) for p, k in kinds.items() if k == USER_DEFINED]
    if user:
        tokenizer.add_tokens(user)
    return tokenizer


class PieceCodec:
    """Encodes and decodes texts; ``differing`` holds the words for which sentencepiece has other ids."""

    def __init__(self, path: str):
        import sentencepiece
        from tokenizers import normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        proto = read_model(path)
        self._words, self.differing = rebuild(proto), set()
        self._normalizer = self._words.normalizer
        self._words.normalizer = normalizers.Sequence([])  # words come normalised
        self._peer = sentencepiece.SentencePieceProcessor(model_file=path)
        self._bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                       else proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
                       else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self._prefix = proto.normalizer_spec.add_dummy_prefix
        # Pieces with a marker inside would join words; texts are then encoded whole.
        self._by_word = self._prefix and all(
            MARK not in p.piece.lstrip(MARK) for p in proto.pieces)
        self._plain = not (proto.normalizer_spec.precompiled_charsmap
                           or proto.normalizer_spec.remove_extra_whitespaces)
        self._encoder = ChunkEncoder(self._encode_new)

    def _chunks(self, text: str) -> list[str]:
        if not text:
            return []
        if self._plain and self._prefix:
            text = MARK + text.replace(" ", MARK)
        else:
            text = self._normalizer.normalize_str(text)
        if not self._by_word:
            return [text]
        if MARK * 2 in text or text.endswith(MARK):
            return re.findall(f"^[^{MARK}]+|{MARK}+[^{MARK}]*", text)
        return text[1:].split(MARK)

    def _encode_new(self, words: list[str]) -> list[list[int]]:
        marked = [w if w[:1] == MARK or not self._by_word else MARK + w for w in words]
        ids = [e.ids for e in self._words.encode_batch_fast(marked, add_special_tokens=False)]
        peers = self._peer.encode([w[1:].replace(MARK, " ") if self._prefix
                                   else w.replace(MARK, " ") for w in marked])
        # sentencepiece gives a lone marker no ids: it takes it for an empty text.
        self.differing.update(word for word, text, own, peer in zip(words, marked, ids, peers)
                              if own != peer and text != MARK)
        return ids

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """Ids of each text, and how many of its words differ from sentencepiece's."""
        chunked = [self._chunks(t) for t in texts]
        return (self._encoder.encode(chunked),
                [sum(map(self.differing.__contains__, c)) if self.differing else 0 for c in chunked])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        data = b"".join(map(self._bytes.__getitem__, ids.tolist()))
        return data[int(self._prefix and data[:1] == b" "):].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens, ids, round_trip and n_differing of every document.

    ``round_trip`` tells whether decoding the ids gives the text back, ``n_differing`` how many of its
    words sentencepiece itself encodes otherwise.

    A null or empty text has no ids. Repeated rows are encoded as often as they occur.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = kept("piece_codec", model_path, lambda: PieceCodec(model_path))
        for whole in batches:
            for low in range(0, len(whole), 1000):
                df = whole.iloc[low:low + 1000]
                texts = [t or "" for t in df["text"]]
                ids, differing = codec.encode(texts)
                yield pd.DataFrame({
                    "doc_id": df["doc_id"].astype("Int64").to_numpy(dtype=object),
                    "n_tokens": [len(x) for x in ids], "ids": ids,
                    "round_trip": [codec.decode(x) == t for x, t in zip(ids, texts)],
                    "n_differing": differing})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids array<int>, round_trip boolean, n_differing long")

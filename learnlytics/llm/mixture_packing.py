"""Pack tokenised documents into fixed-length sequences at a target mix of sources.

Each source is a queue of pieces, at most a sequence long. A piece is due when its source has
served the tokens before it, divided by the source's target share. Pieces are laid end to end in
the order in which they are due. This is deficit round-robin for any number of sources: a source
that got more than its share in one window waits in the next ones, wherever these are packed, and
no source is ever off its target by more than a piece.

Due times are cut into blocks. The tokens of all earlier blocks give the place where a block
starts, so every block is laid out on its own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.chunk_encoder import ChunkEncoder
from learnlytics.llm.worker_memory import kept
from learnlytics.operators.relational import lookup_join
from learnlytics.session import new_run_path

END_ID = 1
#: Tokens that fall due in one block when all sources are served; a task lays out whole blocks.
BLOCK_TOKENS = 2_000_000

#: A byte-level tokenizer may be cut before a space that a word follows.
_CUT = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")
#: Characters up to the Latin blocks, by kind, and the pieces that a byte-level tokenizer merges within.
_LETTER, _NUMBER, _BLANK = "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_PIECE = re.compile(f"'(?:[sdmt]|ll|ve|re)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
                    f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
_LATIN_WORD = re.compile("[\0-\x1f!-\u024f]+")
_BORDER = "\uffff"


def chunks(text: str) -> list[str]:
    """Pieces of ``text`` whose ids, in a row, are the ids of the text.

    A space belongs before every piece but the first, which is marked with one instead; the
    others never start with a space.
    """
    parts = _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
    parts[0] = " " + parts[0]
    return parts


def _byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes Latin characters: a letter for each byte, itself where it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x250)}


class ByteTokenizer:
    """Ids of texts by a byte-level BPE tokenizer, special tokens in the text included."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(f"({'|'.join(special)})") if special else None
        self._letters = _byte_letters()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Pieces are merged once each, so the vocabulary's own memory of them would only cost time.
        self._merges = models.BPE(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                                   for m in model["merges"]],
                                  cache_capacity=0, ignore_merges=model.get("ignore_merges", False))
        self._encoder = ChunkEncoder(self._encode_new)

    def _encode_latin(self, words: list[str]) -> list[list[int]]:
        """Ids of words with a space before each and none inside."""
        pieces = _BORDER.join(_PIECE.findall(" " + " ".join(words))).translate(self._letters).split(_BORDER)
        ids = {piece: [token.id for token in self._merges.tokenize(piece)] for piece in set(pieces)}
        space, out = self._letters[ord(" ")], []
        for piece in pieces:
            if piece[0] == space:
                out.append(ids[piece])
            else:
                out[-1] = out[-1] + ids[piece]
        return out

    def _encode_new(self, parts: list[str]) -> list[list[int]]:
        """Latin words go straight to the vocabulary's merges."""
        latin = [part for part in parts if _LATIN_WORD.fullmatch(part)]
        found = dict(zip(latin, self._encode_latin(latin))) if latin else {}
        others = [part for part in parts if part not in found]
        texts = [part[1:] if part[:1] == " " else " " + part for part in others]
        found.update(zip(others, (x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))))
        return [found[part] for part in parts]

    def _chunks(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return chunks(text)
        return [chunk for part in self._special.split(text) if part
                for chunk in ([" " + part] if self._special.fullmatch(part) else chunks(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self._encoder.encode([self._chunks(text) for text in texts])


def pack_ids(ids: np.ndarray) -> bytes:
    """Two bytes an id where all fit, else four; a first byte tells which."""
    return b"\2" + ids.astype("<u2").tobytes() if ids.max(initial=0) < 65536 else b"\4" + ids.astype("<u4").tobytes()


def unpack_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


TOKENS = ("doc_id string, source string, part int, doc_tokens long, start long, length long, "
          "before long, ids binary")


def tokenize(docs: DataFrame, tokenizer_path: str, sequence: int) -> DataFrame:
    """Every document as pieces of at most ``sequence`` ids, the last id being the end token.

    ``before`` counts the tokens of the same source that precede the piece in its part.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = kept("byte_tokenizer", tokenizer_path, lambda: ByteTokenizer(tokenizer_path))
        served = defaultdict(int)
        for whole in batches:
            for low in range(0, len(whole), 1000):
                df, out = whole.iloc[low:low + 1000], []
                for doc_id, source, part, ids in zip(df["doc_id"], df["source"], df["part"],
                                                     tokenizer.encode(df["text"].tolist())):
                    ids = np.append(ids, END_ID)
                    for start in range(0, len(ids), sequence):
                        piece = ids[start:start + sequence]
                        out.append((doc_id, source, part, len(ids), start, len(piece), served[source], pack_ids(piece)))
                        served[source] += len(piece)
                yield pd.DataFrame(out, columns=[c.split()[0] for c in TOKENS.split(", ")])

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       F.spark_partition_id().alias("part"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, TOKENS)


def due_times(parts: DataFrame, shares: dict[str, float] | None) -> DataFrame:
    """source, part, served (tokens of the source in earlier parts), rate and begin.

    A token of the source is due at begin + rate * (tokens of the source before it). Sources
    without a weight begin when the others have run out.
    """
    spark = parts.sparkSession
    source = Window.partitionBy("source")
    weights = spark.createDataFrame(
        [(s, float(w)) for s, w in (shares or {}).items() if w > 0], "source string, weight double")
    rows = lookup_join(parts, weights, "source", how="left", small=True).select(
        "source", "part", "n", "weight", F.sum("n").over(source).alias("total"),
        (F.sum("n").over(source.orderBy("part")) - F.col("n")).alias("served"))
    given = sum((shares or {}).values())
    end, rest = rows.agg(F.max(F.col("total") * given / F.col("weight")),
                         F.sum(F.when(F.col("weight").isNull(), F.col("n")))).first()
    return rows.select("source", "part", "served",
                       F.coalesce(given / F.col("weight"), F.lit(float(rest or 0)) / F.col("total")).alias("rate"),
                       F.when(F.col("weight").isNull(), float(end or 0)).otherwise(0.0).alias("begin"))


def pack_documents(docs: DataFrame, tokenizer_path: str, shares: dict[str, float] | None = None,
                   sequence: int = 2048, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, source.

    ``shares`` are target weights by source, by default each source's share of all tokens;
    a source without a weight is packed when the others have run out. A null text is empty
    and still has its end token; a null source is the source "". Only the last sequence is
    not full. Repeated rows are packed as often as they occur. A document of up to a sequence is cut
    at most once.
    """
    spark = docs.sparkSession
    run = new_run_path(spark, "packing")
    tokenize(docs, tokenizer_path, sequence).write.option("compression", "zstd").parquet(run + "/tokens")
    tokens = spark.read.parquet(run + "/tokens")
    tokens.groupBy("source", "part").agg(F.sum("length").alias("n")).write.parquet(run + "/parts")
    due_times(spark.read.parquet(run + "/parts"), shares).write.parquet(run + "/due")

    # Each source starts at a place of its own within its first piece, so the only pieces of many
    # small sources are spread over all sequences.
    at = F.col("served") + F.col("before") + F.col("length") * F.pmod(F.xxhash64("source"), F.lit(1024)) / 1024
    pieces = lookup_join(tokens, spark.read.parquet(run + "/due"), ["source", "part"]).withColumn(
        "due", F.col("begin") + F.col("rate") * at).withColumn("block", F.floor(F.col("due") / block_tokens))
    blocks = pieces.groupBy("block").agg(F.sum("length").alias("n")).select(
        "block", (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("first"))
    blocks.write.parquet(run + "/blocks")
    earlier = F.sum("length").over(Window.partitionBy("block").orderBy("due", "source", "part", "before"))
    placed = lookup_join(pieces.withColumn("earlier", earlier - F.col("length")),
                         spark.read.parquet(run + "/blocks"), "block").withColumn(
        "place", F.col("first") + F.col("earlier"))

    room = F.least("length", sequence - F.col("place") % sequence)
    cuts = F.array(F.struct(F.lit(0).cast("long").alias("skip"), room.alias("take")),
                   F.struct(room.alias("skip"), (F.col("length") - room).alias("take")))

    @F.pandas_udf("long")
    def checksum(ids: pd.Series, skip: pd.Series, take: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(unpack_ids(x)[s:s + n].tobytes()) for x, s, n in zip(ids, skip, take)],
                         dtype="int64")

    place = F.col("place") + F.col("cut.skip")
    return placed.withColumn("cut", F.explode(cuts)).where("cut.take > 0").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("start") + F.col("cut.skip")).alias("start"),
        F.col("cut.take").alias("length"), checksum("ids", "cut.skip", "cut.take").alias("ids_crc32"), "doc_tokens",
        F.floor(place / sequence).alias("sequence_id"), (place % sequence).alias("offset"), "source")

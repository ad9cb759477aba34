"""Personal data: formats with checks first, then identifiers known by their context.

Emails, IP addresses, card and phone numbers of a checkable form are the seeds. The words
around them induce patterns; a pattern is trusted by the share of seeds among the
identifier-like strings it surrounds, and such a string by the patterns it occurs in. Some
rounds of this spread from seeds to unseen identifiers, such as local phone numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.row_filter import with_match
from learnlytics.session import new_run_path

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match never starts inside a run of digits, so only its start is tried.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Strings that patterns may turn out to be identifiers, by the kinds they could be.
_CANDIDATE = re.compile(r"(?<![\w.@-])(?:(?P<number>\(?[0-9][0-9 ()./-]{5,30}[0-9])"
                        r"|(?P<email>[\w.+-]{1,64}(?: ?[\[(]at[\])] ?|@)[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})*))"
                        r"(?![\w@-])")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def checked_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of strings with the form and the check of their kind, in order.

    Matches of a kind do not overlap, and one that fails its check is not tried again from a
    later start. Offsets count code points.
    """
    found = []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, m.end(), "email"))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(p := g.lstrip("0")) <= 3 and int(p or 0) <= 255 for g in m.groups()):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def other_candidates(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, shape) of identifier-like strings outside ``taken``; shape: email or number."""
    found, i = [], 0
    for m in _CANDIDATE.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if not any(s < m.end() and e > m.start() for s, e, _ in taken[i:i + 8]):
            if m.lastgroup == "email" or len(_NOT_DIGIT.sub("", m[0])) >= 7:
                found.append((*m.span(), m.lastgroup))
    return found


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a string: two words before it, and one on either side."""
    before = re.sub(r"[0-9]", "0", text[max(0, start - 60):start].lower()).split()[-2:]
    after = re.sub(r"[0-9]", "0", text[end:end + 40].lower()).split()[:1]
    out = []
    if len(before) == 2:
        out.append("< " + " ".join(before))
    if before and after:
        out.append("<> " + before[-1] + " _ " + after[0])
    return out


SPAN = "struct<start:int,end:int,kind:string,value:string,contexts:array<string>>"


def scan(docs: DataFrame) -> DataFrame:
    """row, doc_id, seeds and candidates of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def spans(text, found):
            return [{"start": s, "end": e, "kind": k, "value": text[s:e], "contexts": contexts(text, s, e)}
                    for s, e, k in found]

        for df in batches:
            texts = [t or "" for t in df.pop("text")]
            seeds = [checked_spans(t) for t in texts]
            df["seeds"] = [spans(t, s) for t, s in zip(texts, seeds)]
            df["candidates"] = [spans(t, other_candidates(t, s)) for t, s in zip(texts, seeds)]
            yield df

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"),
                       "text").mapInPandas(
        run, f"row long, doc_id string, seeds array<{SPAN}>, candidates array<{SPAN}>")


def trusted_values(scanned: DataFrame, rounds: int = 3, min_support: int = 5,
                   trust: float = 0.8) -> DataFrame:
    """``value`` and ``found_kind`` of candidates that trusted patterns surround.

    A pattern's score for a kind is the sum of its values' scores over the number of its
    distinct values plus one; patterns with fewer than ``min_support`` values score nothing.
    A value's score is that of its best pattern; seeds keep 1.
    """
    spark = scanned.sparkSession
    run = new_run_path(spark, "pii-patterns")
    each = lambda column, seed: scanned.select(F.explode(column).alias("s")).select(
        "s.value", "s.kind", F.explode("s.contexts").alias("pattern"), F.lit(seed).alias("seed"))
    each("seeds", True).unionAll(each("candidates", False)).distinct().write.parquet(run + "/graph")
    graph = spark.read.parquet(run + "/graph")
    scores = graph.where("seed").select("value", F.col("kind").alias("found_kind"), F.lit(1.0).alias("score")).distinct()
    support = graph.groupBy("pattern").agg(F.countDistinct("value").alias("n")).where(F.col("n") >= min_support)
    for i in range(rounds):
        patterns = (graph.select("pattern", "value").distinct().join(scores, "value")
                    .groupBy("pattern", "found_kind").agg(F.sum("score").alias("total"))
                    .join(support, "pattern").select("pattern", "found_kind", (F.col("total") / (F.col("n") + 1)).alias("by_pattern")))
        spread = (graph.where("NOT seed").join(patterns, "pattern")
                  .where((F.col("kind") == "email") == (F.col("found_kind") == "email"))
                  .groupBy("value", "found_kind").agg(F.max("by_pattern").alias("score")))
        scores = graph.where("seed").select("value", F.col("kind").alias("found_kind"), F.lit(1.0).alias("score")).distinct().unionAll(spread)
        scores.write.parquet(f"{run}/scores-{i}")
        scores = spark.read.parquet(f"{run}/scores-{i}")
    best = scores.where(F.col("score") >= trust).groupBy("value").agg(
        F.max_by("found_kind", F.struct("score", "found_kind")).alias("found_kind"))
    return best.join(graph.where("NOT seed").select("value").distinct(), "value")


def find_pii(docs: DataFrame, **settings) -> DataFrame:
    """row, doc_id (as text), ``base`` and ``spans``: arrays of (start, order of kind, end, kind).

    ``base`` holds the checked formats, ``spans`` also what contexts revealed. A null text is
    empty. ``row`` tells repeated rows apart.
    """
    spark = docs.sparkSession
    path = new_run_path(spark, "pii") + "/scan"
    scan(docs).write.parquet(path)
    scanned = spark.read.parquet(path)
    found = trusted_values(scanned, **settings)
    added = (scanned.select("row", F.explode("candidates").alias("s")).select("row", "s.start", "s.end", "s.value")
             .join(found, "value").groupBy("row").agg(F.collect_list(_span(
                 F.col("start"), F.col("end"), F.col("found_kind"))).alias("added")))
    base = F.transform("seeds", lambda s: _span(s["start"], s["end"], s["kind"]))
    return (scanned.withColumn("base", base).join(added, "row", "left")
            .select("row", "doc_id", "base", F.sort_array(F.concat("base", F.coalesce(
                "added", F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")))).alias("spans")))


def _span(start: Column, end: Column, kind: Column) -> Column:
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind).cast("int")
    return F.struct(start.alias("start"), place.alias("place"), end.alias("end"), kind.alias("kind"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pii_report(docs: DataFrame) -> DataFrame:
    """Counts of checked formats, their digest, and all spans, for every document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_pii(docs).select(F.col("doc_id").cast("long").alias("doc_id"), *[count(k) for k in KINDS],
                                 F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def mask_pii(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every found string replaced by its kind in angle brackets, as ``<email>``.

    ``n_chars``, where present, is counted anew. Overlapping spans are masked as one, named
    after the first.
    """
    spark = docs.sparkSession
    path = new_run_path(spark, "pii") + "/spans"
    # Spans depend on the text alone, so its digest brings them back, whatever the ids are. Only
    # texts that may have spans are shuffled.
    digest = F.md5(F.coalesce("text", F.lit("")))
    find_pii(docs.select(digest.alias("doc_id"), "text"), **settings).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_digest"), "spans").dropDuplicates(["_digest"]).write.parquet(path)
    spans, key = spark.read.parquet(path), F.xxhash64("_digest")
    rows = with_match(docs.select(F.struct("*").alias("_doc"), digest.alias("_digest")), key, spans, key, "_match")
    text = F.col("_doc.text")
    done = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda a, s: F.when(
        s["start"] < a["at"], F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(
        F.struct(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"],
                          F.lit(">")).alias("out"), s["end"].alias("at"))))
    masked = rows.where("_match").join(spans, "_digest", "left").withColumn("_done", F.when(F.col("spans").isNotNull(), done))
    new = F.when(F.col("_done").isNull(), text).otherwise(
        F.concat("_done.out", F.substring(text, F.col("_done.at") + 1, F.length(text))))
    columns = []
    for c in docs.columns:
        old = F.col(f"_doc.`{c}`")
        columns.append((new if c == "text" else F.length(new).cast(docs.schema[c].dataType) if c == "n_chars" else old).alias(c))
    return rows.where("NOT _match").select("_doc.*").unionAll(masked.select(*columns))

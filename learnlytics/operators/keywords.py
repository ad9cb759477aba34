"""Subtitle keywords: caption lines, tokens, stop words, counts and per-group top words.

Words are produced by one narrow pipeline (no shuffle): drop one trailing carriage
return, keep caption text lines (not empty, no '-->' timing arrow), split on single
spaces, lower-case, delete '.' and ',', then drop 32-bit integers and tokens with an
apostrophe. Stop words are removed with an anti join against the list, broadcast after
a size check. Counting is a grouped count with map-side partial aggregation, so very
frequent words cost one partial row per task. Per-group top-k rankings split large
groups into word buckets first (see ``relational.top_k_per_group``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.text import (
    is_caption_text,
    is_noise_token,
    normalize_token,
    split_tokens,
    strip_carriage_return,
)
from learnlytics.operators.relational import (
    distinct_count,
    is_small,
    lookup_join,
    top_k,
    top_k_per_group,
)

# Hash buckets per group when ranking words within a course or language.
RANK_BUCKETS = 16


def caption_lines(lines: DataFrame) -> DataFrame:
    """Caption text lines (CR removed), dropping empty lines and timing lines."""
    cleaned = lines.withColumn("line", strip_carriage_return("line"))
    return cleaned.where(is_caption_text("line"))


def tokenize(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw token: ``keep`` columns, 0-based ``position`` and ``word``.

    The line is split as is; apply ``strip_carriage_return`` first for CRLF input.
    """
    return lines.select(*keep, F.posexplode(split_tokens("line")).alias("position", "word"))


def subtitle_words(lines: DataFrame) -> DataFrame:
    """Every raw token of every line (CR removed), unfiltered and unchanged."""
    cleaned = lines.withColumn("line", strip_carriage_return("line"))
    return tokenize(cleaned, ("track_id", "line_no")).select(
        "track_id", "line_no", F.col("position").cast("int").alias("position"), "word")


def drop_noise_tokens(words: DataFrame) -> DataFrame:
    """Normalised words without 32-bit integers and apostrophe tokens."""
    normalized = words.withColumn("word", normalize_token("word"))
    return normalized.where(~is_noise_token("word"))


def candidate_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalised caption words before stop-word removal, with ``keep`` columns."""
    tokens = tokenize(caption_lines(lines), keep).drop("position")
    return drop_noise_tokens(tokens)


def remove_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Words not equal to any stop-word entry (exact, untrimmed comparison).

    The size check counts the list as given; its distinct entries are no more.
    """
    stops = stop_words.select("word").distinct()
    return lookup_join(words, stops, "word", how="left_anti", small=is_small(stop_words))


def meaningful_words(lines: DataFrame, stop_words: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Caption words that are neither noise nor stop words."""
    return remove_stop_words(candidate_words(lines, keep), stop_words)


def word_counts(words: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per (keys..., word)."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words; ties by word in code-point order."""
    return top_k(counts.select("word", "count"), [F.desc("count"), F.asc("word")], k)


def top_words_per_group(counts: DataFrame, groups: Sequence[str], k: int = 10,
                        measure: str = "count") -> DataFrame:
    """Up to ``k`` words per group by ``measure`` descending, then word; ranked 1..k."""
    ranked = top_k_per_group(counts, groups, [F.desc(measure), F.asc("word")], k,
                             split_by="word", buckets=RANK_BUCKETS)
    return ranked.select(*groups, "word", measure, F.col("rank").cast("int").alias("rank"))


def derive_stop_words(words: DataFrame, groups: DataFrame, group: str = "course_id") -> DataFrame:
    """Words that occur in every group listed in ``groups`` (distinct ``group`` values).

    The number of groups is one scalar computed by a small job; each word's number of
    groups is a two-step distinct count, so frequent words do not gather in one task.
    """
    n_groups = groups.select(group).distinct().count()
    per_word = distinct_count(words, ["word"], group, "groups")
    return per_word.where(F.col("groups") == n_groups).select("word")


def tfidf(words: DataFrame, groups: DataFrame, group: str = "course_id") -> DataFrame:
    """Per (group, word): term count times ln(groups / groups containing the word).

    Words found in every group score 0 and are dropped.
    """
    n_groups = groups.select(group).distinct().count()
    tf = word_counts(words, [group]).withColumnRenamed("count", "tf")
    # One row per (group, word), so a word's row count is its group frequency; the
    # window reuses the shuffle on word instead of joining a second aggregate.
    df = F.count(F.lit(1)).over(Window.partitionBy("word"))
    scored = tf.withColumn("tfidf", F.col("tf") * F.log(F.lit(float(n_groups)) / df))
    return scored.where(F.col("tfidf") > 0).select(group, "word", "tfidf")

"""Line-first cleaning of documents with built-in functions only.

Every line is judged on its own: symbol noise and shouting (punctuation), menus and link
rows (navigation), licence, cookie and account notices (boilerplate), and stuttering.
Failing lines are removed. A document goes when it fails the length or repetition check,
or when the removed lines held more than ``max_lost`` of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but the six ASCII white-space characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Phrases of notices that are not part of a text, matched in lines of up to 40 words.
BOILERPLATE = (r"(?i)\b(all rights reserved|licensed under|released under the \w+ license|"
               r"terms of (use|service)|privacy policy|accept (all )?cookies|enable javascript|"
               r"sign up for|subscribe to our|click here|log in to)\b")
WINDOW = 8
#: Bits for a word's place in its text.
PLACE_BITS = 26


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _join_ahead(hashes: str, step: int) -> Column:
    return F.transform(hashes, lambda h, i: F.shiftleft(h, step).bitwiseXOR(
        F.get(hashes, i + step)))


def line_fails(line: Column, words: Column) -> Column:
    """True for a line that breaks a punctuation, navigation, boilerplate or stutter rule."""
    n = F.size(words)
    count = lambda chars: F.regexp_count(line, F.lit(chars))
    noise = count(r"[#*$%&<>{}\[\]~^=\\]") * 10 > F.length(line)
    shouting = count("!") > n
    menu = count("[|»›•·]") * 10 >= F.greatest(F.lit(20), n * 3)
    notice = (n <= 40) & line.rlike(BOILERPLATE)
    stutter = (n >= 6) & (F.size(F.filter(
        words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))) * 2 > n)
    marked = count(r"[#*$%&<>{}\[\]~^=\\!|»›•·]") >= 2  # one look settles most lines
    return (n > 0) & ((marked & (noise | shouting | menu)) | notice | stutter)


def line_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``_stats`` of counts and ``_lines``, the lines that pass.

    Counts (long): n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words (words inside an eight-word window that the text
    holds twice or more) and lost_words (words of failing lines). A null text has no words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Separate columns, each dropped from the rows once its last reader has run.
    df = docs.withColumn("_all_lines", F.split(whole, "\n", -1))
    df = df.withColumn("_by_line", F.transform(
        "_all_lines", lambda x: F.array_remove(F.split(x, WORD_BREAK, -1), "")))
    df = df.withColumn("_fails", F.zip_with("_all_lines", "_by_line", line_fails))
    # Arrays are paired by zip_with: a staged column read inside a lambda could be inlined there.
    pick = lambda flags, test: F.filter(F.zip_with("_all_lines", flags, lambda x, y: F.when(
        test(y), x)), lambda x: x.isNotNull())
    df = df.withColumns({
        "_words": F.flatten("_by_line"),
        "_full": pick("_by_line", lambda words: F.size(words) > 0),
        "_lost": _total(F.zip_with("_by_line", "_fails", lambda w, bad: F.when(bad, F.size(w))
                                   .otherwise(0))),
        "_lines": pick("_fails", lambda bad: ~bad),
        "_symbols": F.regexp_count(whole, F.lit(SYMBOLS))})
    df = df.withColumns({
        "_n": F.size("_words"),
        "_chars": F.length(F.array_join("_words", "")),
        "_dup": F.size("_full") - F.size(F.array_distinct("_full")),
        "_windows": F.transform("_words", lambda w: F.xxhash64(w))})
    n = F.col("_n")
    # Each step joins a hash with the one 1, 2 and 4 places on: windows of 2, 4 and 8 words.
    for step in (1, 2, 4):
        df = df.withColumn("_windows", _join_ahead("_windows", step))
    df = df.withColumn("_windows", F.when(n >= WINDOW, F.slice(
        "_windows", 1, F.greatest(n - (WINDOW - 1), F.lit(1)))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # Sorting longs is fast: a hash's high bits, then its place. Neighbours compare in full.
    low = F.lit((1 << PLACE_BITS) - 1).cast("long")
    df = df.withColumn("_sorted", F.when(repeated, F.sort_array(F.transform(
        "_windows", lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))))
    df = df.withColumn("_sorted", F.transform("_sorted", lambda x: x.bitwiseAND(low).cast("int")))
    hash_at = lambda i: F.get("_windows", F.get("_sorted", i))
    df = df.withColumn("_starts", F.sort_array(F.filter("_sorted", lambda x, i: F.coalesce(
        F.get("_windows", x) == hash_at(i + 1), F.lit(False)) | F.coalesce(
        F.get("_windows", x) == hash_at(i - 1), F.lit(False)))))
    covered = F.transform("_starts", lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), i + 1) - x, F.lit(WINDOW))))
    long = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    stats = F.struct(
        long(n, "n_words"), long(F.col("_chars"), "word_chars"),
        long(F.col("_symbols"), "n_symbols"), long(F.col("_dup"), "n_dup_lines"),
        long(_total(covered), "n_repeat_words"), long(F.col("_lost"), "lost_words"))
    # Filters on plain columns would be pushed below the staged arrays, which would then be worked
    # out anew for every element. They stay above a column that reads the row number.
    return df.withColumn("_stats", F.when(F.monotonically_increasing_id() >= 0, stats)).drop(
        "_all_lines", "_by_line", "_fails", "_full", "_words", "_lost", "_symbols", "_n", "_chars",
        "_dup", "_windows", "_sorted", "_starts")


def judge_documents(docs: DataFrame, text: str = "text", min_words: int = 20,
                    max_repeat_percent: int = 30, max_lost: float = 0.5) -> DataFrame:
    """``docs`` plus ``_stats``, ``_lines``, ``_base_failed`` and ``_kept``.

    A null or empty text has no words and fails. Repeated rows are judged alike; columns of
    ``docs`` other than ``text`` are passed through.
    """
    s = lambda name: F.col(f"_stats.{name}")
    return (line_statistics(docs, text)
            .withColumn("_base_failed", (s("n_words") < min_words)
                        | (s("n_repeat_words") * 100 > s("n_words") * max_repeat_percent))
            .withColumn("_kept", ~F.col("_base_failed")
                        & (s("lost_words") <= s("n_words") * max_lost)))


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict for every document."""
    return judge_documents(docs.select("doc_id", "text")).select(
        "doc_id", "_stats.n_words", "_stats.word_chars", "_stats.n_symbols",
        "_stats.n_dup_lines", "_stats.n_repeat_words",
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"),
        "_stats.lost_words")


def clean_documents(docs: DataFrame) -> DataFrame:
    """Kept documents, without their failing lines; the columns of ``docs`` stay as they are.

    ``n_chars``, where present, is counted anew.
    """
    df = judge_documents(docs).where("_kept").withColumn("text", F.array_join("_lines", "\n"))
    if "n_chars" in docs.columns:
        df = df.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return df.select(*docs.columns)

"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees propose rules, the conjunctions along their paths. A logistic model with a
lasso penalty keeps the few that matter. What remains is one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.line_rules import WORD_BREAK
from learnlytics.llm.row_filter import may_match
from learnlytics.session import new_run_path

FEATURES = ["log_words", "word_length", "marks", "separators", "exclamations", "capitals", "digits",
            "stutter", "variety", "sentence_ends"]


def text_features(docs: DataFrame) -> DataFrame:
    """``docs`` plus one column per name in FEATURES, over the whole text; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    df = docs.withColumn("_words", F.array_remove(F.split(text, WORD_BREAK, -1), ""))
    df = df.withColumns({
        "_n": F.greatest(F.size("_words"), F.lit(1)).cast("double"),
        "_chars": F.greatest(F.length(text), F.lit(1)).cast("double"),
        "_same": F.size(F.filter("_words", lambda w, i: (i > 0) & (w == F.get("_words", i - 1)))),
        "_distinct": F.size(F.array_distinct("_words"))})
    share = lambda pattern, whole: F.regexp_count(text, F.lit(pattern)) / F.col(whole)
    return df.withColumns({
        "log_words": F.log1p(F.size("_words").cast("double")),
        "word_length": F.col("_chars") / F.col("_n"),
        "marks": share(r"[#*$%&<>{}~^=\\]", "_n"), "separators": share("[|»›•·]", "_n"),
        "exclamations": share("!", "_n"), "capitals": share(r"\p{Lu}", "_chars"),
        "digits": share("[0-9]", "_chars"), "stutter": F.col("_same") / F.col("_n"),
        "variety": F.col("_distinct") / F.col("_n"), "sentence_ends": share(r"[.?!](?=\s|$)", "_n"),
    }).drop("_words", "_n", "_chars", "_same", "_distinct")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a tuple of (feature, "<=" or ">", limit), all of which must hold."""

    bias: float
    rules: tuple[tuple[float, tuple], ...]

    def score(self) -> Column:
        """Probability of label 1, from the columns of ``text_features``."""
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple) -> Column:
    out = F.lit(True)
    for name, sign, limit in rule:
        out = out & ((F.col(name) <= limit) if sign == "<=" else (F.col(name) > limit))
    return out


def tree_rules(description: str) -> set[tuple]:
    """Every path, from the root to any inner or last node, in a printed Spark ML forest."""
    rules, path = set(), []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if re.match(r" *Tree ", line):
            path = []
        elif m:
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (FEATURES[int(m[2])], m[3], float(m[4])))]
            rules.add(tuple(sorted({p for _, p in path})))
    return rules


def fit_rules(rows: DataFrame, trees: int = 20, depth: int = 3, lasso: float = 0.0005) -> RuleModel:
    """Fit on ``rows`` with FEATURES and a ``label`` of 0.0 or 1.0.

    With one label only, or none, the model is the smoothed share of label 1.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    n, ones = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), ())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt",
                                    subsamplingRate=0.7).fit(assembled)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), ())
    held = rows.select("label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    matrix = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    model = LogisticRegression(regParam=lasso, elasticNetParam=1.0, standardization=False, maxIter=60).fit(matrix)
    weights = zip(model.coefficients.toArray().tolist(), rules)
    return RuleModel(float(model.intercept), tuple((w, r) for w, r in weights if abs(w) > 1e-6))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> tuple[DataFrame, RuleModel]:
    """``docs`` (doc_id, text) with held_out and FEATURES for the text, and the model fitted on them.

    Rows whose CRC-32 of the doc_id has remainder 2 by 4 are held out. Of the others with a
    label, at most ``sample_rows``, taken by hash, are learnt from. Labels that differ for one
    doc_id count by their mean; null labels do not.
    """
    spark = docs.sparkSession
    path = new_run_path(spark, "rule-ensemble")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    text_features(docs).select("doc_id", held_out.alias("held_out"), *[c for c in docs.columns if c not in (
        "doc_id", "text")], *FEATURES).write.parquet(path + "/features")
    features = spark.read.parquet(path + "/features")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("double").alias("label"))
    (features.where("NOT held_out").join(known, "doc_id").select("label", "doc_id", *FEATURES)
     .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).write.parquet(path + "/sample"))
    return features, fit_rules(spark.read.parquet(path + "/sample"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, held_out and score, the probability of good quality.

    Only text statistics go into a score; ``learn`` tells which rows the model is fitted on.
    """
    features, model = learn(docs, labels)
    return features.withColumn("score", model.score()).drop(*FEATURES)


def score_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return score_documents(docs.select("doc_id", "text"), labels).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """``docs`` whose score reaches ``limit``; the columns stay as they are.

    All are kept if the labels teach no rule, as when there are none or all are alike: every
    document then has the same score, which says nothing about any of them.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id")
    key = F.xxhash64("doc_id")
    _, model = learn(may_match(docs.select("doc_id", "text"), key, known, key), labels)
    if not model.rules:
        return docs
    # A score that reads the row number is worked out once, before the filter.
    score = F.when(F.monotonically_increasing_id() >= 0, model.score())
    scored = text_features(docs.select("text", F.struct("*").alias("_doc"))).withColumn("_score", score)
    return scored.where(F.col("_score") >= limit).select("_doc.*")

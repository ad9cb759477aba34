"""URL filter: domain rules first, then two character language models.

Variable-order Markov models of accepted and of rejected URLs share one backoff formula.
The score of a URL is the mean over its characters of the difference of the two models'
log-likelihoods, so long URLs count no more than short ones. The limit between the two
classes is calibrated on the scores of the training URLs.

Models are trained on, and URLs scored as, distinct shapes: the lower-cased host and path
with every digit as ``0``. A host with a third of all pages has few shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.session import new_run_path

#: Longest context, in characters.
ORDER = 4
#: Weight of the shorter context, in observations.
BACKOFF = 2.0
#: Characters assumed for the uniform model that ends the backoff.
ALPHABET = 64

#: Words that mark a host as unwanted when no labelled URLs are given.
REJECTED_TERMS = ["casino", "poker", "bets", "betting", "jackpot", "pills", "viagra", "pharma-cheap",
                  "adult", "porn", "xxx", "escort", "spam", "warez", "ads-", "adserver", "track",
                  "malware", "phish"]

#: (rule, host and its subdomains, start of the path, verdict)
DOMAIN_RULES = [("net/", "net", "/", "block"), ("example.net/en/", "example.net", "/en/", "allow"),
                ("example.com/de/", "example.com", "/de/", "block"), ("org/fr/", "org", "/fr/", "allow")]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[tuple]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, domain, start, verdict in sorted(rules, key=lambda r: len(r[0])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def ngrams(shapes: DataFrame) -> DataFrame:
    """One row per character of each shape: ``shape``, context plus character as ``gram``."""
    padded = F.concat(F.lit("\x02" * ORDER), F.col("shape"), F.lit("\x03"))
    return shapes.select("*", F.explode(F.sequence(F.lit(1), F.length("shape") + 1)).alias("at"),
                         padded.alias("padded")).select(
        *shapes.columns, F.expr(f"substring(padded, at, {ORDER + 1})").alias("gram"))


def train_ratio(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log P(character | context) under rejected less accepted URLs.

    ``grams`` holds every gram to be scored with ``accepted`` and ``rejected``, the number of
    training shapes' characters that show it. Each order is smoothed by the next shorter one.
    """
    df = grams
    kinds = ("accepted", "rejected")
    p = {k: F.lit(1.0 / ALPHABET) for k in kinds}
    for order in range(ORDER + 1):
        ending = F.expr(f"right(gram, {order + 1})")
        context = F.expr(f"substring(right(gram, {order + 1}), 1, {order})")
        seen = grams.groupBy(ending.alias("ending")).agg(
            *[F.sum(k).alias(f"{k}_n{order}") for k in kinds])
        after = grams.groupBy(context.alias("context")).agg(
            *[F.sum(k).alias(f"{k}_c{order}") for k in kinds])
        df = (df.withColumn("ending", ending).withColumn("context", context)
              .join(seen, "ending").join(after, "context").drop("ending", "context"))
        p = {k: (F.col(f"{k}_n{order}") + BACKOFF * p[k]) / (F.col(f"{k}_c{order}") + BACKOFF)
             for k in kinds}
    return df.select("gram", (F.log(p["rejected"]) - F.log(p["accepted"])).alias("ratio"))


def score_shapes(shapes: DataFrame) -> DataFrame:
    """``shape``, ``score`` and ``limit`` for distinct shapes with a training ``label``.

    ``label`` is accepted, rejected or null. The limit lies between the mean scores of the
    two labels, nearer to the one that varies less. Without examples of both labels it is
    null: there is nothing to tell apart.
    """
    grams = ngrams(shapes)
    counted = grams.groupBy("gram").agg(
        *[F.sum((F.col("label").eqNullSafe(k)).cast("int")).cast("double").alias(k)
          for k in ("accepted", "rejected")])
    spark = shapes.sparkSession
    run = new_run_path(spark, "url-models")
    counted.write.parquet(run + "/grams")
    train_ratio(spark.read.parquet(run + "/grams")).write.parquet(run + "/ratios")
    (grams.join(spark.read.parquet(run + "/ratios"), "gram")
     .groupBy("shape", "label").agg(F.avg("ratio").alias("score")).write.parquet(run + "/scores"))
    scores = spark.read.parquet(run + "/scores")
    m = {r.label: r for r in scores.where("label IS NOT NULL").groupBy("label").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd")).collect()}
    limit = None
    if len(m) == 2:
        a, r = m["accepted"], m["rejected"]
        limit = (a.mean * (r.sd + 1e-6) + r.mean * (a.sd + 1e-6)) / (a.sd + r.sd + 2e-6)
    return scores.select("shape", "score", F.lit(limit).cast("double").alias("limit"))


def judge_urls(pages: DataFrame, rules: list[tuple] = DOMAIN_RULES,
               rejected_terms: list[str] = REJECTED_TERMS) -> DataFrame:
    """page_id, host, path, rule, verdict, score and limit for every row of ``pages``.

    A rule's verdict stands; other URLs are blocked when their score exceeds the limit. The
    models learn from the URLs themselves: shapes with a host that holds one of
    ``rejected_terms`` are rejected examples, the others accepted ones. A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("shape", F.regexp_replace(
        F.lower(F.concat("host", "path")), "[0-9]", "0"))
    bad = F.lit(False)
    for term in rejected_terms:
        bad = bad | F.col("host").contains(term)
    shapes = urls.where("shape != ''").groupBy("shape").agg(F.max(bad).alias("bad")).select(
        "shape", F.when(F.col("bad"), "rejected").otherwise("accepted").alias("label"))
    scores = score_shapes(shapes)
    found = match_rule(F.col("host"), F.col("path"), rules)
    return (urls.join(scores, "shape", "left").withColumn("_found", found)
            .select("page_id", "host", "path", F.col("_found.rule").alias("rule"),
                    F.coalesce(F.col("_found.verdict"),
                               F.when(F.col("score") > F.col("limit"), "block"),
                               F.lit("allow")).alias("verdict"), "score", "limit"))

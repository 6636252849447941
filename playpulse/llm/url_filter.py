"""URL filter: host and path rules, then a character language-model ratio.

Two character models with variable-order contexts (3, 2, 1 or no preceding
characters, each order smoothed with the next shorter one) are trained: one on URLs that
the rules block and one on URLs that they allow. A URL that no rule covers is
judged by the difference of its two log-likelihoods per character, against a
threshold calibrated on the same labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.storage import stored

ORDER = 3
#: Weight of the shorter context, in observations.
SMOOTHING = 4.0
#: Characters that the shortest order takes for equally likely before it has seen any.
SYMBOLS = 100


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without `://`."""
    rest = F.regexp_extract(url, r"(?s)://(.*)", 1)
    authority = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(authority, upper, lower), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (`host/path-prefix`, verdict) that fits, as a struct, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _symbols(url: Column) -> Column:
    """The URL with letters in lower case and digits as 0, between marks of its start and end."""
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(F.lower(url), "[0-9]", "0"), F.lit("$"))


def _grams(urls: DataFrame) -> DataFrame:
    """Each gram of each whole URL: (key, gram)."""
    grams = F.regexp_extract_all("symbols", F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))"), F.lit(1))
    return urls.select("key", F.explode(grams).alias("gram"))


def train(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratio (blocked to allowed) of the last character of each gram seen.

    `labelled` has the columns url and verdict (block or allow). Returns
    (gram, ratio) for every order, a gram of k + 1 characters for a context of k.
    """
    counts = stored(
        _grams(labelled.select(F.col("verdict").alias("key"), _symbols(F.col("url")).alias("symbols")))
        .groupBy("gram")
        .agg(*[F.count_if(F.col("key") == v).alias(v) for v in ("block", "allow")]),
        "url-grams",
    )
    model = None
    for order in range(ORDER + 1):
        grams = counts.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(
            F.sum("block").alias("block"), F.sum("allow").alias("allow")
        )
        contexts = grams.groupBy(F.expr(f"left(gram, {order})").alias("context")).agg(
            F.sum("block").alias("all_block"), F.sum("allow").alias("all_allow")
        )
        level = grams.withColumn("context", F.expr(f"left(gram, {order})")).join(contexts, "context")
        if model is None:
            level = level.withColumns({"low_block": F.lit(1 / SYMBOLS), "low_allow": F.lit(1 / SYMBOLS)})
        else:
            lower = model.where(F.length("gram") == order).select(
                F.col("gram").alias("suffix"), F.col("p_block").alias("low_block"), F.col("p_allow").alias("low_allow")
            )
            level = level.withColumn("suffix", F.expr(f"right(gram, {order})")).join(lower, "suffix")
        level = level.select(
            "gram",
            *[
                ((F.col(v) + SMOOTHING * F.col(f"low_{v}")) / (F.col(f"all_{v}") + SMOOTHING)).alias(f"p_{v}")
                for v in ("block", "allow")
            ],
        )
        model = level if model is None else model.unionByName(level)
    return model.select("gram", (F.log("p_block") - F.log("p_allow")).alias("ratio"))


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log-likelihood ratio per character: (key, score) for `urls` (key, url).

    Each character takes the ratio of its longest context in the model. That is looked
    up once for each different gram. A URL without characters to judge scores 0.
    """
    grams = _grams(urls.select("key", _symbols(F.col("url")).alias("symbols")))
    known, ratios = grams.select("gram").distinct(), []
    for order in range(ORDER, -1, -1):
        level = model.where(F.length("gram") == order + 1).select(
            F.col("gram").alias(f"g{order}"), F.col("ratio").alias(f"r{order}")
        )
        known = known.join(level, F.expr(f"right(gram, {order + 1})") == F.col(f"g{order}"), "left")
        ratios.append(F.col(f"r{order}"))
    known = stored(known.select("gram", F.coalesce(*ratios, F.lit(0.0)).alias("ratio")), "gram-ratios")
    return grams.join(known, "gram").groupBy("key").agg(F.avg("ratio").alias("score"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and score.

    `rule` and its verdict come from the longest fitting rule. Where none
    fits, `rule` is NULL, `score` is the calibrated difference, and the URL is blocked
    if it is above 0. A missing URL, or labelled URLs of one kind only, score
    0 and are allowed. Equal URLs are scored once.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page_id"), url.alias("url"))
    host, path = host_and_path(F.col("url"))
    rows = rows.withColumns({"host": host, "path": path})
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "url", "host", "path", "found.rule", "found.verdict"
    )
    distinct = stored(rows.groupBy("url").agg(F.first("verdict").alias("verdict")), "urls")
    model = stored(train(distinct.where("verdict IS NOT NULL")), "url-model")
    scores = stored(score(distinct.select(F.col("url").alias("key"), "url"), model), "url-scores")
    middle = (
        distinct.join(scores, distinct["url"] == scores["key"])
        .groupBy()
        .agg(*[F.percentile_approx(F.when(F.col("verdict") == v, F.col("score")), 0.5).alias(v) for v in ("block", "allow")])
        .first()
    )
    if middle["block"] is None or middle["allow"] is None:
        calibrated = F.lit(0.0)
    else:
        calibrated = F.col("score") - (middle["block"] + middle["allow"]) / 2
    judged = rows.join(scores, rows["url"] == scores["key"], "left").withColumn(
        "score", F.when(F.col("rule").isNull() & (F.col("url") != ""), calibrated).when(F.col("rule").isNull(), 0.0)
    )
    verdict = F.coalesce("verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")

"""Secrets in texts: fixed patterns, and character Markov models for the rest.

The patterns find credentials by their form. Other long tokens are compared under two
first-order Markov models of characters, one of random strings and one
of ordinary identifiers; a token that is likelier random is a secret.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.arrays import before_each, blocks, once
from playpulse.llm.membership import unused
from playpulse.llm.storage import whole_text

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Documents whose words train the model of ordinary identifiers, at most.
SAMPLE_DOCUMENTS = 2000
CODES = 128
#: Characters of the blocks from which masked texts are put together.
TEXT_BLOCK = 4096


@dataclass(frozen=True)
class TokenModel:
    """Log-likelihood ratio (random to ordinary) of each pair of ASCII characters."""

    ratios: tuple[float, ...]
    threshold: float


def labelled_samples(docs: DataFrame, text_column: str = "text", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Tokens labelled random or not: (token, random).

    Ordinary identifiers are the words of the `documents` texts with the
    smallest hashes that occur more than once, without those that a pattern covers. Digests of numbers in
    base 64 serve as random strings.
    """
    texts = docs.select(whole_text(text_column).alias("text")).withColumn("order", F.xxhash64("text"))
    last = texts.select("order").orderBy("order").limit(documents).agg(F.max("order")).first()[0]
    texts = texts.where(F.col("order") <= F.lit(last)).distinct()
    bare = F.regexp_replace(F.regexp_replace(F.col("text"), ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    words = texts.select(F.explode(F.regexp_extract_all(bare, F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0))).alias("token"))
    words = words.groupBy("token").count().where("count > 1").select("token")  # a secret hardly ever comes twice
    digests = texts.select(
        F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(64)), lambda i: F.base64(F.unhex(F.sha2(F.concat_ws(" ", i, "order"), 256))))
        ).alias("token")
    )
    return words.withColumn("random", F.lit(False)).unionByName(digests.withColumn("random", F.lit(True)))


def _pairs(token: Column) -> Column:
    """A code for each two neighbouring characters."""
    pairs = F.regexp_extract_all(token, F.lit("(?s)(?=(..))"), F.lit(1))
    return F.transform(pairs, lambda two: F.ascii(two) * CODES + F.ascii(F.right(two, F.lit(1))))


def train(samples: DataFrame) -> TokenModel:
    """Fit both models on labelled tokens (token, random) of two or more ASCII characters.

    Only the counts of character pairs reach the driver, at most 2 x 128 x 128.
    Without samples of both kinds nothing is ever reported as random.
    """
    counts = (
        samples.where(F.length("token") >= 2)
        .select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .collect()
    )
    seen = {kind: [0.1] * (CODES * CODES) for kind in (False, True)}
    for row in counts:
        seen[row["random"]][row["pair"]] += row["count"]
    logs = {}
    for kind, cells in seen.items():
        totals = [sum(cells[a * CODES : (a + 1) * CODES]) for a in range(CODES)]
        logs[kind] = [math.log(n / totals[i // CODES]) for i, n in enumerate(cells)]
    both = len({row["random"] for row in counts}) == 2
    return TokenModel(tuple(r - o for r, o in zip(logs[True], logs[False])), 0.5 if both else math.inf)


def randomness(token: Column, model: TokenModel) -> Column:
    """Mean log-likelihood ratio per character pair."""
    ratios = F.split(F.lit(",".join(f"{r:.4f}" for r in model.ratios)), ",").cast("array<double>")
    total = F.aggregate(_pairs(token), F.lit(0.0), lambda s, pair: s + F.get(ratios, pair))
    return total / (F.length(token) - 1)


_SPAN = "array<struct<start:int,rank:int,stop:int,value:string>>"


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    The text between matches and the matches themselves alternate, so the
    lengths of what stands before a match add up to its start.
    """
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(
        between.alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    found = F.filter(found, lambda x: x["match"].isNotNull())

    def placed(matches: Column) -> Column:
        ends = before_each(F.transform(matches, lambda x: F.length(x["before"]) + F.length(x["match"])), lambda a, b: a + b)
        return F.transform(
            F.arrays_zip(matches.alias("x"), ends.alias("at")),
            lambda y: F.struct(
                (y["at"] + F.length(y["x"]["before"])).alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                (y["at"] + F.length(y["x"]["before"]) + F.length(y["x"]["match"])).alias("stop"),
                y["x"]["value"].alias("value"),
            ),
        )

    return F.when(text.rlike(pattern), once(found, placed)).otherwise(F.array().cast(_SPAN))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of `others`, which are sorted by their start."""
    near = F.transform(
        blocks(others),
        lambda some: F.struct(
            F.get(some, F.lit(0))["start"].alias("start"),
            F.array_max(F.transform(some, lambda k: k["stop"])).alias("stop"),
            some.alias("spans"),
        ),
    )
    meets = lambda a, b: (a["start"] < b["stop"]) & (b["start"] < a["stop"])
    free = lambda groups: F.filter(
        spans, lambda x: ~F.exists(groups, lambda g: meets(g, x) & F.exists(g["spans"], lambda k: meets(k, x)))
    )
    return once(near, free)


def find_secrets(docs: DataFrame, model: TokenModel, text_column: str = "text", name: str = "secrets") -> DataFrame:
    """`docs` with the column `name`: sorted spans (start, rank, stop, value).

    `rank` is the place of the span's kind in KINDS, `stop` is exclusive, and
    both places count code points. Pattern spans of different kinds may
    overlap; a random token is reported only where no pattern span is. A missing
    or empty text has no spans.
    """
    text = whole_text(text_column)
    assigned = F.filter(_spans(text, ASSIGN, "assign", 2), lambda x: F.length(x["value"]) >= 6)
    known = F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    likely = F.filter(_spans(text, TOKEN, "random"), lambda x: randomness(x["value"], model) > model.threshold)
    both = once(F.array_sort(known), lambda sure: F.array_sort(F.concat(sure, _apart(likely, sure))))
    return docs.withColumn(name, both)


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with each run of overlapping spans replaced by `mask`; `spans` are sorted and not empty."""
    size = TEXT_BLOCK

    def part(pieces: Column, start: Column, stop: Column) -> Column:
        first = F.floor(start / size).cast("int")
        some = F.array_join(F.slice(pieces, first + 1, F.floor(stop / size).cast("int") - first + 1), "")
        return F.substring(some, start - first * size + 1, stop - start)

    def put_together(pieces: Column) -> Column:
        ends = before_each(F.transform(spans, lambda x: x["stop"]), lambda a, b: F.greatest(a, b))
        kept = F.transform(
            F.filter(F.arrays_zip(ends.alias("end"), spans.alias("x")), lambda y: y["x"]["start"] >= y["end"]),
            lambda y: F.concat(part(pieces, y["end"], y["x"]["start"]), F.lit(mask)),
        )
        last = F.array_max(F.transform(spans, lambda x: x["stop"]))
        return F.concat(F.array_join(kept, ""), part(pieces, last, F.length(text)))

    return once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)), put_together)


def redact(docs: DataFrame, model: TokenModel, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """`docs` with each secret replaced by `mask`; other texts and all other columns stay as they are."""
    name = unused("secrets", docs)
    found, text = find_secrets(docs, model, text_column, name), F.col(text_column)
    return found.withColumn(text_column, F.when(F.size(name) > 0, _masked(text, F.col(name), mask)).otherwise(text)).drop(name)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["stop"])), ","
    )


def secret_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: counts by pattern kind, a digest of the pattern spans, and all spans as text."""
    model = train(labelled_samples(docs, text_column))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = find_secrets(rows, model)
    known = F.filter("secrets", lambda x: x["rank"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["rank"] == KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )

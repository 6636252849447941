"""Words that stand together more often than apart, by Toivonen's sampling method.

Counting every phrase of a large corpus would shuffle mostly phrases that occur once or twice. A
sample therefore proposes words and phrases first. A full pass then counts exactly what was
proposed, and its negative border: the phrases all of whose parts were proposed. If something outside the
proposals turns out to be frequent, longer phrases with it may have been missed. It is then proposed too,
and another pass counts only what this adds, until nothing is missing. So the sample decides how
much work there is, and never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.batches import text_slices
from playpulse.llm.storage import stored, whole_text
from playpulse.llm.word_arrays import BITMAP, bitmap, has, hash_strings, joined, mix, places, split_words

MARKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
NO_LANGUAGE = "und"
#: Part of the documents that proposes phrases.
SAMPLE = 0.1
#: Parts in which the best phrases of a language are looked for first.
PARTS = 64
HASH_KEY = "phrases of words"

#: For phrases of 1, 2, ... words, the bits of those proposed.
Proposals = list[np.ndarray]


def _phrase_counts(part: pa.RecordBatch, longest: int, proposed: Proposals, before: Proposals) -> Iterator[tuple]:
    """(languages, number of words, phrases, counts) of one slice, for phrases that are due."""
    words = split_words(part.column("text"), BLANKS, MARKS, lower=True)
    language = part.column("lang").dictionary_encode()
    spoken = language.indices.to_numpy().astype("i8")[words.text]
    total = np.bincount(spoken, minlength=len(language.dictionary))
    yield language.dictionary, 0, pa.array([""] * len(total), pa.large_string()), total
    known, code = len(words.known), words.code
    if not len(code):
        return
    tongue = _hash(language.dictionary)[spoken]
    hashed, place_hash = words.hashes(HASH_KEY)[code], tongue
    # `phrase` numbers equal phrases alike; `due` and `old` tell whether all parts were proposed now, or before.
    phrase, start = spoken, np.arange(len(code))
    due, old = np.ones(len(code), bool), np.zeros(len(code), bool)
    old[:] = bool(before)
    for size in range(1, longest + 1):
        if size > 1:
            # A phrase is its first part and one word more, in the same piece.
            last = start + size - 1
            fits = np.flatnonzero(last < len(code))
            fits = fits[words.piece[start[fits]] == words.piece[last[fits]]]
            at = np.full(len(code) + 1, -1)
            at[start] = np.arange(len(start))
            rest = at[start[fits] + 1]  # the part without the first word
            fits, rest = fits[rest >= 0], rest[rest >= 0]
            seen = has(proposed[size - 2], mark)
            done = has(before[size - 2], mark) if before else np.zeros(len(mark), bool)
            due, old = seen[fits] & seen[rest] & due[fits] & due[rest], done[fits] & done[rest] & old[fits] & old[rest]
            start, phrase, place_hash = start[fits][due], phrase[fits][due], place_hash[fits][due]
            old, due = old[due], due[due]
        if not len(start):
            return
        word = start + size - 1
        phrase = pa.array(phrase * known + code[word]).dictionary_encode().indices.to_numpy().astype("i8")
        count = np.bincount(phrase)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(phrase), prepend=-1))  # numbered as they appear
        place_hash = mix(place_hash * np.uint64(31) + hashed[word])
        mark = places(place_hash)
        fresh = ~old[first]
        first, count = first[fresh], count[fresh]
        if len(first):
            tongues = language.dictionary.take(pa.array(spoken[start[first]]))
            yield tongues, size, joined(words.known, *[code[start[first] + i] for i in range(size)]), count


def _hash(strings: pa.Array) -> np.ndarray:
    return hash_strings(strings, HASH_KEY)


def _count(docs: DataFrame, longest: int, proposed: Proposals, before: Proposals = ()) -> DataFrame:
    """(lang, size, phrase, n): phrases whose parts are all proposed, without those that were so `before`.

    Size 0 holds the number of words of each language.
    """
    context = docs.sparkSession.sparkContext
    sets = context.broadcast((list(proposed), list(before)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for languages, size, phrases, n in _phrase_counts(part, longest, *sets.value):
                columns = [languages, pa.array(np.full(len(n), size, "i4")), phrases.cast(pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "n"])

    counts = docs.mapInArrow(count, "lang string, size int, phrase string, n bigint")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _bits(phrases: DataFrame, size: int) -> np.ndarray:
    """The bits of the phrases (lang, size, phrase) of one size."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            words = split_words(batch.column("phrase").cast(pa.large_string()), BLANKS)
            hashed = words.hashes(HASH_KEY)[words.code].reshape(len(batch), size)
            value = _hash(batch.column("lang"))
            for i in range(size):
                value = mix(value * np.uint64(31) + hashed[:, i])
            yield pa.RecordBatch.from_arrays([pa.array(places(value))], names=["place"])

    return bitmap(phrases.where(F.col("size") == size).select("lang", "phrase").mapInArrow(place, "place bigint"))


def frequent_phrases(docs: DataFrame, longest: int, least: int, sample: float = SAMPLE) -> DataFrame:
    """(lang, size, phrase, n): every phrase of up to `longest` words that occurs `least` times, counted exactly.

    `docs` has the columns lang and text, without missing values. The rows of size 0 hold the words of each language.
    """
    everything = [np.full((1 << BITMAP) // 8, 255, np.uint8)] * (longest - 1)
    wanted = (F.col("n") >= least) | (F.col("size") == 0)
    # A phrase that is just frequent enough is expected this often in the sample.
    hint = _count(docs.sample(sample, seed=1), longest - 1, everything).where(F.col("n") >= max(1, int(least * sample)))
    hint = stored(hint, "proposed-phrases")
    proposed = [_bits(hint, size) for size in range(1, longest)]
    found = stored(_count(docs, longest, proposed).where(wanted), "phrases", done=[hint])
    while True:
        wider = [bits | _bits(found, size) for size, bits in enumerate(proposed, 1)]
        if all(np.array_equal(new, old) for new, old in zip(wider, proposed)):
            return found
        more = stored(_count(docs, longest, wider, proposed).where(wanted & (F.col("size") > 1)), "more-phrases")
        found, proposed = found.unionByName(more), wider


def _words(phrase: Column, start, length) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int | None = 2000, share: int = 50) -> DataFrame:
    """Phrases of 2 to `longest` words that occur at least `least` times, best first, for each language.

    Returns lang, rank, phrase, a, l, r, n, score. `docs` has the columns lang and text; a missing text is empty, and
    a missing language is `und`. Only A to Z are lower-cased, and phrases don't cross punctuation or line ends. `a`
    is the phrase's count and n that of all words. Cut in two where it holds together least, its parts occur l and r times, and the
    score is floor(1,000,000 * a * a / (l * r)). Phrases that lie within a longer one in at least `share` percent of their places are
    left out. `top` keeps the best of each language; None keeps all. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), whole_text("text").alias("text"))
    found = frequent_phrases(texts, longest, least)
    counts = found.select("lang", "phrase", "n")
    phrases = found.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns(
        {"head": _words(F.col("phrase"), F.lit(1), F.col("k")), "tail": _words(F.col("phrase"), F.col("k") + 1, F.col("size"))}
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r")}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    weakest = (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .groupBy("lang", "size", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    spots = F.explode(
        F.flatten(
            F.transform(
                F.sequence(F.lit(2), F.col("size") - 1),
                lambda length: F.transform(
                    F.sequence(F.lit(1), F.col("size") - length + 1),
                    lambda start: F.array_join(F.slice(F.split("phrase", " "), start, length), " "),
                ),
            )
        )
    )
    inner = phrases.where("size > 2").select("lang", spots.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * share)
    )
    scored = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if top is not None:  # most rows go before a language comes together
        part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
        scored = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

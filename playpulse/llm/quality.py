"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

For each language a modified Kneser-Ney model of character 4-grams is trained
on the texts that people have marked as good. Every document gets its
perplexity under the model of its language, and is rejected above a
quantile of the perplexities of that language's trusted texts. Trusted texts are dealt
into two halves, and each is scored by a model of the other half: a model that has
read a text finds it too easy, and the limit would reject good texts that are new to it.

The models are one Spark table, sharded by n-gram, with any number of languages. Documents
are gathered in blocks. A block asks for each n-gram once, however often its
documents use it, and meets the answers again to score its documents. The blocks are scored in a
few parts, one after the other, so that only one part of the text is shuffled at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.llm.batches import text_slices
from playpulse.llm.membership import with_membership
from playpulse.llm.storage import stored

ORDER = 4
#: Bits of a character in the code of an n-gram. Rare characters beyond them count as two, as in UTF-16.
BITS = 16
#: Text whose n-grams are asked for together.
BLOCK_BYTES = 8 << 20
#: Parts in which the blocks are scored. While a part is scored, its text is on disk twice.
PARTS = 4
#: Compression level of stored text. Level 5 takes a sixth less room than level 1.
LEVEL = 5
#: Documents above this quantile of trusted perplexity, with this margin on its logarithm, are rejected.
QUANTILE, MARGIN = 0.99, 0.05
#: A short text's log-perplexity scatters, so it is judged less by this much over the root of its length.
SCATTER = 2.0
#: Name of the model of all trusted text, for documents without a language.
COMMON = ""
#: The halves of trusted text are 0 and 1; all other documents are scored by the model of both.
BOTH = 2


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """4-gram codes of all texts in a row, and where each text's codes end.

    Every text is preceded by white space, so it has one 4-gram for each character.
    """
    encoded = [("   " + text).encode("utf-16-le", "surrogatepass") for text in texts]
    units = np.frombuffer(b"".join(encoded), "<u2").astype("i8")
    codes = units[:-3] << 3 * BITS | units[1:-2] << 2 * BITS | units[2:-1] << BITS | units[3:]
    sizes = np.array([len(e) // 2 - 3 for e in encoded], "i8")
    ends = np.cumsum(sizes)
    # The three codes that start at a text's last characters reach into the next text.
    place = np.arange(int(ends[-1])) + np.repeat(3 * np.arange(len(texts)), sizes)
    return codes[place], ends


def _by_model(part: pa.RecordBatch | pa.Table, common: bool) -> Iterator[tuple[str, int, list[int]]]:
    """The rows that each model scores, as (model, half, rows); with `common`, trusted texts also under that model."""
    rows: dict[tuple[str, int], list[int]] = {}
    for i, (lang, half) in enumerate(zip(part.column("lang").to_pylist(), part.column("half").to_pylist())):
        rows.setdefault((lang or COMMON, half), []).append(i)
        if common and lang and half != BOTH:
            rows.setdefault((COMMON, half), []).append(i)
    for (model, half), at in rows.items():
        yield model, half, at


def _blocks(docs: DataFrame, common: bool) -> DataFrame:
    """Blocks of documents: rows with some `docs` of a block, and rows (model, half, gram, n) with its n-grams.

    Every block belongs to one `part`.
    """
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int64()), ("docs", pa.binary()), ("model", pa.string()), ("half", pa.int32())]
        + [("gram", pa.int64()), ("n", pa.int64())]
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        found: dict[tuple[str, int], list[pa.Table]] = {}
        packed = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=LEVEL))

        def rows(n: int, /, **columns: pa.Array) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(n, block))
            columns["part"] = pa.array(np.full(n, sum(divmod(block, 1 << 32)) % PARTS, "i4"))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

        def flush() -> Iterator[pa.RecordBatch]:
            for (model, half), tables in found.items():
                sums = pa.concat_tables(tables).group_by("gram").aggregate([("n", "sum")]).combine_chunks()
                for part in sums.to_batches():
                    names = pa.array([model]).take(pa.array(np.zeros(len(part), "i8")))
                    halves = pa.array(np.full(len(part), half, "i4"))
                    yield rows(len(part), model=names, half=halves, gram=part.column("gram"), n=part.column("n_sum"))
            found.clear()

        for part in text_slices(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=packed) as writer:
                writer.write_batch(part)
            yield rows(1, docs=pa.array([sink.getvalue().to_pybytes()], pa.binary()))
            texts = part.column("text").to_pylist()
            for model, half, at in _by_model(part, common):
                counts = pa.array(_grams([texts[i] for i in at])[0]).value_counts()
                found.setdefault((model, half), []).append(pa.table({"gram": counts.field(0), "n": counts.field(1)}))
            size += sum(map(len, texts))
            if size >= BLOCK_BYTES:
                yield from flush()
                block, size = block + 1, 0
        yield from flush()

    return docs.mapInArrow(gather, "part int, block bigint, docs binary, model string, half int, gram bigint, n bigint")


def _level(counts: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """(model, half, gram, p): probability of each n-gram's last character after the others.

    The discounted share of the n-gram in its context is mixed with the probability
    after the context without its first character. The three discounts of each model
    come from how many n-grams were seen once to four times. An n-gram with n = 0
    was asked for and never seen. Models without any text have no rows.
    """
    seen = [F.count_if(F.col("n") == k).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    discounts = counts.groupBy("model", "half").agg(*seen, F.count_if(F.col("n") > 0).alias("kinds")).where("kinds > 0")
    y = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1.0))
    d = {k: F.col(f"n{k}") for k in (1, 2, 3, 4)}
    amount = lambda k: F.greatest(
        F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * d[k + 1] / F.greatest(d[k], F.lit(1.0)))
    )
    discounts = discounts.select("model", "half", "kinds", *[amount(k).alias(f"d{k}") for k in (1, 2, 3)])
    less = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    rows = counts.join(discounts, ["model", "half"]).withColumn("less", less)
    rows = rows.withColumn("context", F.shiftrightunsigned("gram", BITS))
    contexts = rows.groupBy("model", "half", "context").agg(F.sum("n").alias("total"), F.sum("less").alias("freed"))
    rows = rows.join(contexts, ["model", "half", "context"])
    share = F.when(F.col("total") > 0, (F.col("n") - F.col("less")) / F.col("total")).otherwise(0.0)
    rest = F.when(F.col("total") > 0, F.col("freed") / F.col("total")).otherwise(1.0)
    if shorter is None:  # every character seen, and one place for all others
        return rows.select("model", "half", "gram", (share + rest / (F.col("kinds") + 1)).alias("p"))
    return rows.join(shorter.withColumnsRenamed({"gram": "end", "p": "q"}), ["model", "half", "end"]).select(
        "model", "half", "gram", (share + rest * F.col("q")).alias("p")
    )


def _probabilities(grams: DataFrame) -> DataFrame:
    """(model, half, gram, p) for all `grams` (model, half, gram, n) that a model with text is asked for.

    The texts of one half train the model that scores the other half, and the model of both.
    """
    uses = F.expr(
        f"IF(half = {BOTH}, array(struct(half, 0L AS n)), array(struct(half, 0L AS n), struct(1 - half AS half, n), struct({BOTH} AS half, n)))"
    )
    sums = grams.groupBy("model", "half", "gram").agg(F.sum("n").alias("n"))
    used = sums.select("model", "gram", F.explode(uses).alias("use")).select("model", "use.half", "gram", "use.n")
    ending = lambda order: F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("end")
    counts = used.groupBy("model", "half", "gram").agg(F.sum("n").alias("n"))
    levels = [stored(counts.select("*", ending(ORDER - 1)), "ngram-counts")]
    for order in range(ORDER - 1, 0, -1):  # in how many different contexts each shorter n-gram occurs
        shorter = levels[-1].groupBy("model", "half", F.col("end").alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.append(stored(shorter.select("*", ending(order - 1)), "ngram-counts"))
    found = None
    for counts in reversed(levels):
        found = stored(_level(counts, found), "ngram-probabilities", done=[counts] if found is None else [counts, found])
    return found


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log-perplexity of every document of `docs` (doc_id, lang, text) over its whole text.

    `trusted` has the distinct ids of trusted documents. Returns (doc_id, lang, model, half, size,
    log_perplexity, judged), where `judged` is less by the allowance for short texts. Both
    are NULL without text or model. If a document has no language, trusted texts
    have a second row for the model of all languages.
    """
    common = not docs.where("coalesce(lang, '') = ''").isEmpty()
    half = F.when(F.col("trusted"), F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")).otherwise(BOTH).alias("half")
    known = with_membership(docs.select("doc_id", "lang", "text"), "doc_id", trusted, "trusted")
    blocks = stored(_blocks(known.select("doc_id", "lang", "text", half), common), "text-blocks")
    grams = blocks.where("gram IS NOT NULL").select("block", "model", "half", "gram", "n")
    probabilities = _probabilities(grams)
    schema = T.StructType(
        [*docs.select("doc_id", "lang").schema.fields, T.StructField("model", T.StringType()), T.StructField("half", T.IntegerType())]
        + [T.StructField("size", T.LongType()), T.StructField("log_perplexity", T.DoubleType()), T.StructField("judged", T.DoubleType())]
    )

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        names = answers.column("model").combine_chunks().dictionary_encode()
        names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else names
        known, halves = names.dictionary.to_pylist(), answers.column("half").to_numpy()
        gram, log_p, own = answers.column("gram").to_numpy(), answers.column("log_p").to_numpy(), names.indices.to_numpy()
        tables = {}
        for k, model in enumerate(known):
            for half in range(BOTH + 1):
                at = np.flatnonzero((own == k) & (halves == half))
                at = at[np.argsort(gram[at])]
                if len(at):
                    tables[model, half] = gram[at], log_p[at]
        found = []
        for docs in texts.column("docs"):
            part = pa.ipc.open_stream(docs.as_buffer()).read_all()
            written = part.column("text").to_pylist()
            for model, half, at in _by_model(part, common):
                codes, ends = _grams([written[i] for i in at])
                sizes = np.diff(np.r_[0, ends])
                scores = np.full(len(at), np.nan)
                if (model, half) in tables and len(codes):
                    asked = pa.array(codes).dictionary_encode()
                    keys, values = tables[model, half]
                    each = values[np.searchsorted(keys, asked.dictionary.to_numpy())][asked.indices.to_numpy()]
                    sums = np.diff(np.r_[0, np.cumsum(each)][np.r_[0, ends]])
                    scores[sizes > 0] = -sums[sizes > 0] / sizes[sizes > 0]
                judged = scores - SCATTER / np.sqrt(np.maximum(sizes, 1))
                rows = part.select(["doc_id", "lang"]).take(pa.array(at))
                columns = [pa.array([model] * len(at)), pa.array(np.full(len(at), half, "i4")), pa.array(sizes)]
                columns += [pa.array(s, mask=np.isnan(s)) for s in (scores, judged)]
                found.append(pa.table([*rows.columns, *columns], names=schema.names))
        return pa.concat_tables(found)

    scored = []
    for k in range(PARTS):
        part = blocks.where(F.col("part") == k)
        texts = part.where("docs IS NOT NULL").select(F.col("block").alias("text_block"), "docs")
        asked = part.where("gram IS NOT NULL").select("block", "model", "half", "gram")
        answers = asked.join(probabilities, ["model", "half", "gram"]).select(*asked.columns, F.log("p").alias("log_p"))
        scores = texts.groupBy("text_block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
        scored.append(stored(scores, "perplexity", done=[blocks, probabilities] if k == PARTS - 1 else []))
    return reduce(DataFrame.unionByName, scored)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, log_perplexity, threshold, kept.

    `labels` (doc_id, quality) marks trusted documents with quality 1. A document
    without a language is judged by the model of all trusted text, with the limit of the language that
    this model finds hardest. A document without text is rejected; one whose
    language has no trusted text to judge it by is kept.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    scores = perplexities(docs, good)
    limit = F.percentile_approx("judged", QUANTILE, 10_000) + MARGIN
    limits = scores.where(F.col("half") != BOTH).groupBy("model", "lang").agg(limit.alias("limit"))
    limits = limits.groupBy("model").agg(F.max("limit").alias("limit"))
    threshold = F.coalesce("limit", F.lit(float("inf")))
    kept = (F.col("size") > 0) & F.coalesce(F.col("judged") <= F.col("threshold"), F.lit(True))
    return (
        scores.where(F.col("model") == F.coalesce("lang", F.lit(COMMON)))
        .join(F.broadcast(limits), "model", "left")
        .withColumn("threshold", threshold)
        .select("doc_id", "lang", "log_perplexity", "threshold", kept.alias("kept"))
    )

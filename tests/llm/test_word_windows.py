"""Phrases and repeated windows against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from playpulse.llm import phrase_mining, shared_windows
from playpulse.llm.word_arrays import split_words

ODD = [None, "", " \t\n", "É. é,É x y\x0bZ", "...", "日本 語", "A\x00B <b>"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    common = [f"w{i}" for i in range(12)]
    passage = " ".join(rng.choices("abcdefgh", k=60))
    out = [" ".join(rng.choices(common, k=rng.randint(1, 90))) + rng.choice([".", "! Yes", "\n"]) for _ in range(60)]
    out += [f"{' '.join(rng.choices(common, k=40))} {passage} {' '.join(rng.choices(common, k=3))}" for _ in range(8)]
    return [*out, *out[:5], "New York City. " * 14 + "New  york", "ab " * 300, " ".join(map(str, range(5000))), *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3]) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    # Extra columns whose names the operators use themselves.
    return made.selectExpr("*", "1 AS n", "2 AS start", "'x' AS phrase", "4 AS size", "true AS marked").repartition(3)


def test_words_lie_between_blanks():
    import pyarrow as pa

    texts = ["  Ab c", "", "d", "e\tf.G", "é.. h"]
    words = split_words(pa.array(["skipped", *texts], pa.large_string())[1:], b" \t", b".", lower=True)
    found = [words.known[c].as_py().decode() for c in words.code]
    assert list(zip(words.text, found)) == [(0, "ab"), (0, "c"), (2, "d"), (3, "e"), (3, "f"), (3, "g"), (4, "é"), (4, "h")]
    pieces = list(words.piece)
    assert pieces[0] == pieces[1] and pieces[3] == pieces[4] and len(set(pieces)) == 6


def best_phrases(rows, longest: int, least: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in often.items():
            around = [b for p, b in often.items() if len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} "]
            if around and 100 * max(around) >= 50 * a:
                continue
            score, k = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize(("longest", "top", "sample"), [(3, 2000, 0.1), (4, 7, 0.0), (2, 2000, 1.0)])
def test_phrases(docs, texts, longest, top, sample, monkeypatch):
    """Whatever the sample proposes, even nothing, the result is the same."""
    monkeypatch.setattr(phrase_mining.frequent_phrases, "__defaults__", (sample,))
    found = phrase_mining.collocations(docs, longest, 10, top)
    rows = [([None, "en", "fr"][i % 3], t) for i, t in enumerate(texts)]
    assert {tuple(row) for row in found.collect()} == best_phrases(rows, longest, 10, top)


@pytest.mark.parametrize("window", [1, 5, 35])
def test_repeated_windows(docs, texts, window, monkeypatch):
    monkeypatch.setattr(shared_windows, "AT_ONCE", 1000)  # so that the longest text is cut
    split = [re.findall("[^ \t-\r]+", t or "") for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    found = {row.doc_id: row for row in shared_windows.without_shared_windows(docs, window, text=True).collect()}
    assert len(found) == len(texts)
    for doc_id, words in enumerate(split):
        gone = set()
        for i in range(len(words) - window + 1):
            if count[tuple(words[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        row = found[doc_id]
        assert (row.n_words, row.n_removed, row.kept) == (len(words), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_tables(docs):
    assert phrase_mining.collocations(docs.where("false")).count() == 0
    assert shared_windows.without_shared_windows(docs.where("false")).count() == 0

"""Token ids of whole texts from a tokenizer that drops white space, word by word.

Such a tokenizer never joins characters across white space, so a text's ids
are those of its words in a row. Each word is encoded once and its ids are
then reused, which the vectorised lookup below makes several times faster than encoding texts.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered between batches, at most; beyond it only those of the current batch are kept.
WORDS = 300_000
#: Words given to the tokenizer at once; its results take about a kilobyte each until they are read.
AT_ONCE = 2_000
LONGEST_KEPT = 48
#: Such a tokenizer also parts words from these marks, so a space between them changes no ids but leaves fewer different words.
MARK_AFTER_WORD = "([A-Za-z])([.,;:!?])"


class WordEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known: dict[str, bytes] = {}

    @staticmethod
    @functools.lru_cache(maxsize=2)
    def shared(path: str) -> WordEncoder:
        """One encoder for each Python worker, so that tasks share the known words."""
        return WordEncoder(path)

    def _learn(self, words: list[str]) -> None:
        simple = [w for w in words if w.isascii() and w.isalpha()]
        model = self._tokenizer.model
        for word in simple:  # one word of the tokenizer's own splitting, in lower case
            self._known[word] = np.array([t.id for t in model.tokenize(word.lower())], "<u4").tobytes()
        rest = [w for w in words if not (w.isascii() and w.isalpha())]
        for i in range(0, len(rest), AT_ONCE):
            part = rest[i : i + AT_ONCE]
            for word, found in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` (no missing ones) in a row, and where each text's ids end."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, MARK_AFTER_WORD, r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self._known) > WORDS:
            self._known = {w: self._known[w] for w in words if w in self._known}
        self._learn([w for w in words if w not in self._known])
        found = [self._known[w] for w in words]
        for word in words:
            if len(word) > LONGEST_KEPT:
                self._known.pop(word, None)
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        at = coded.indices.to_numpy()
        each = sizes[at]
        ends = np.cumsum(each)
        firsts = (np.cumsum(sizes) - sizes)[at]
        total = int(ends[-1]) if len(ends) else 0
        tokens = ids[np.repeat(firsts - (ends - each), each) + np.arange(total)]
        per_text = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)).astype("i8")
        return tokens, np.r_[0, ends][per_text]

"""Word-by-word token ids against the tokenizer's own ids of whole texts."""

import os

import numpy as np
import pyarrow as pa

from playpulse.llm import words


def test_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(words, "WORDS", 5)  # so that the memory overflows between batches
    encoder = words.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", "One, two; three... don't. Stop!", "a.b c!d?? é. 3.5a.", " \n", "One two " * 50 + "x" * 200 + "."]
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(texts, pa.large_string()))
        for text, found in zip(texts, np.split(ids, ends[:-1])):
            assert found.tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids

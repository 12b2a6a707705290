import re

import numpy as np
import pyarrow as pa
from rows import ODD, prose

from revstar.llm.tokens import BY_SPACE, ngrams, words_of


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_words_are_those_of_a_plain_split_in_any_chunking():
    texts = ODD + [prose(i, 400) for i in range(1200)]
    known, seen, i = {}, {}, 0
    for words in words_of(pa.array(texts), BY_SPACE):
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            own = _split(texts[i])
            assert len(own) == b - a
            for word, code in zip(own, words.hashes[a:b].tolist(), strict=True):
                assert known.setdefault(word, code) == code and seen.setdefault(code, word) == word
            i += 1
    assert i == len(texts)


def test_ngrams_stay_inside_their_text():
    words = next(words_of(pa.array(["a b c", "a b", None, "a b c d"])))
    pairs, bounds = ngrams(words.hashes, words.bounds, 2)
    assert np.diff(bounds).tolist() == [2, 1, 0, 3]
    assert pairs[0] == pairs[2] == pairs[3] and pairs[1] == pairs[4]


def test_no_texts():
    assert list(words_of(pa.array([], pa.string()))) == []

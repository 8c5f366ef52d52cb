"""Token ids of texts through a cache of words.

The 49k word vocabulary never joins characters across white space, so a text's ids are those of
its words in turn, and most words of a text have been seen before.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

#: Words kept per Python worker, about 150 MB; a full cache starts anew.
WORDS_KEPT = 600_000
#: Marks that form a token run of their own after a letter.
MARKS = b".,;:!?|*#$%&()"


@functools.cache
def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    The tokenizer must ignore ASCII case and treat white space only as a border of words.
    """
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def exact(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    class Words(dict):
        def __missing__(self, word: bytes) -> bytes:
            if len(self) >= WORDS_KEPT:
                self.clear()
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem[-1:].isalpha():
                ids = self[stem] + self[word[len(stem) :]]
            else:
                ids = exact(word.decode())
            self[word] = ids
            return ids

    words = Words()

    def encode(text: str) -> bytes:
        if "<|" in text and any(s in text.lower() for s in special):
            return exact(text)  # lower-casing first would turn other text into special tokens
        return b"".join(map(words.__getitem__, text.encode().lower().split()))

    return encode

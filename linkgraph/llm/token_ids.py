"""Token ids of whole texts, with the work shared between repeated words."""

from __future__ import annotations

import os
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkgraph.llm.arrays import free_memory

# Words kept by one Python worker, some 150 bytes each; then it starts anew.
CACHED_WORDS = 300_000
# Seconds that a worker keeps an unused tokenizer for its next task.
IDLE_SECONDS = 3

# Words that the tokenizer's own preparation would only put in lower case.
_PLAIN = re.compile("([A-Za-zß-öø-ÿ]+)([.,!|]*)")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# A full stop or comma between a letter and white space, which is a token of its own.
_SENTENCE_MARK = re.compile(rb"(?<=[a-z])([.,])(?=\s)")


class WordTokenizer(dict):
    """Ids of a text as little-endian bytes; a dict from words to their ids.

    For tokenizers that drop white space and never join across it, so that a
    text's ids are those of its words in turn. Plain words go straight to the
    vocabulary's merges; all others take the tokenizer's full path.
    """

    def __init__(self, path: str):
        super().__init__()
        self.full = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.full.get_vocab_size() <= 1 << 16 else "<u4")
        letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: letters.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if not plain:
            ids = np.array(self.full.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        elif text == plain[1].lower():
            ids = self._merged(text)
        else:
            ids = self[plain[1].lower().encode()] + self._merged(plain[2])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _merged(self, part: str) -> bytes:
        tokens = self.full.model.tokenize(part.translate(self.letters)) if part else []
        return np.array([token.id for token in tokens], self.kind).tobytes()

    def ids(self, text: str | None) -> bytes:
        """All ids of a text; null and empty texts have none."""
        data = (text or "").encode()
        if b"<|" not in data:
            # Special tokens are the only ones that tell A from a.
            data = _SENTENCE_MARK.sub(rb" \1", data.lower())
        return b"".join(map(self.__getitem__, data.split()))


_idle: dict[str, tuple[WordTokenizer, threading.Timer]] = {}


def _free(path: str) -> None:
    _idle.pop(path, None)
    free_memory()


@contextmanager
def word_tokenizer(path: str) -> Iterator[WordTokenizer]:
    """The tokenizer of a file, with the words that earlier tasks of this worker met.

    It is freed soon after its last use, so that a worker has its memory back for other jobs.
    """
    tokenizer, release = _idle.pop(path, (None, None))
    if release:
        release.cancel()
    if tokenizer is None:
        tokenizer = WordTokenizer(path)
    try:
        yield tokenizer
    finally:
        release = threading.Timer(IDLE_SECONDS, _free, (path,))
        release.daemon = True
        _idle[path] = tokenizer, release
        release.start()

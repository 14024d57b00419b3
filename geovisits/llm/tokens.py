"""Token ids of texts, for use inside tasks."""

from __future__ import annotations

import os
import threading
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
CHARS_AT_ONCE = 1_000_000
MAX_HELD_CHARS = 9_000_000
IDLE_SECONDS = 3
SPACE = "\u0120"  # how byte-level vocabularies write a space


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's definition, sent to every executor once.

    ``path`` names the JSON file; by default it is ``byte_bpe_50k.json`` in
    the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer never joins text across the start of a run of white space,
    so a text's ids are those of its words, each with the space before it. It
    works on new words only, many in one call; the tokens that begin with a
    space show where each word starts. A text in which a space touches other
    white space is encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.words: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.held > MAX_HELD_CHARS:
            self.words, self.held = {}, 0
        split = [text.split(" ") for text in texts]
        openings = [words.pop(0) for words in split]
        self._learn(set().union(*split).difference(self.words))
        firsts = self.tokenizer.encode_batch_fast(openings, add_special_tokens=False)
        found = []
        for text, opening, words, first in zip(texts, openings, split, firsts, strict=True):
            try:
                if opening[-1:].isspace():
                    raise KeyError
                rest = b"".join(map(self.words.__getitem__, words))
                found.append(np.concatenate([np.array(first.ids, "<u4"), np.frombuffer(rest, "<u4")]))
            except KeyError:
                found.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"))
        return found

    def _learn(self, words: set[str]) -> None:
        new = [word for word in words if word and not word[0].isspace() and not word[-1].isspace()]
        if new:
            text = " " + " ".join(new)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.starts_word[ids])
            ends = np.append(starts[1:], len(ids))
            data = ids.tobytes()
            for word, start, end in zip(new, (4 * starts).tolist(), (4 * ends).tolist(), strict=True):
                self.words[word] = data[start:end]
            self.held += len(text)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


_idle: threading.Timer | None = None


def _keep_encoder(busy: bool) -> None:
    """Drop the encoder and its words some seconds after the last use.

    Python workers live on between tasks, and later stages need the memory.
    """
    global _idle
    if _idle:
        _idle.cancel()
    _idle = None if busy else threading.Timer(IDLE_SECONDS, _encoder.cache_clear)
    if _idle:
        _idle.daemon = True
        _idle.start()


def encode_documents(texts: Iterable[str | None], definition: str, end_id: int = END_ID) -> Iterator[np.ndarray]:
    """Each text's ids with ``end_id`` behind them; a null text is empty."""
    _keep_encoder(busy=True)
    encoder = _encoder(definition)
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHARS_AT_ONCE:
            yield from (np.append(ids, np.uint32(end_id)) for ids in encoder.encode(held))
            held, size = [], 0
    yield from (np.append(ids, np.uint32(end_id)) for ids in encoder.encode(held))
    _keep_encoder(busy=False)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))

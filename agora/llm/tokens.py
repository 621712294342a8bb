"""Token ids of many texts, with a cache of chunks already encoded.

Byte-level BPE with the usual split pattern never joins a space and the
non-space after it to what stands before, nor a single line break between two
words to either.  Text cut there gives the same ids chunk by chunk, and most chunks of a corpus have been seen before, so each
Python worker keeps a bounded table of them and sends only new ones to the
``tokenizers`` library.  A text that holds a special token's string is encoded whole, as the library
reads such a string as that token.
"""

from __future__ import annotations

import os
import re

import numpy as np

MAX_CACHED = 1_000_000
BEFORE_WORD = re.compile(r" (?=\S)")
_encoders: dict[str, ChunkEncoder] = {}


def cut(text: str) -> list[str]:
    """Chunks of a text; each follows a space, or begins with a line break."""
    if " \n" in text:
        return BEFORE_WORD.split(text)
    if "\n" in text and "\n\n" not in text and "\n " not in text and text[-1] != "\n":
        return text.replace("\n", " \n").split(" ")
    return text.split(" ")


class _Codes(dict):
    """Numbers chunks in order of appearance and remembers the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = code = len(self)
        self.new.append(chunk)
        return code


class ChunkEncoder:
    """Encodes texts with one tokenizer file."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # A byte-level vocabulary writes each byte as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self) -> None:
        """Encode the new chunks.  A key that begins with a space opens a
        text.  Chunks with white space where a word should begin get length
        -1, as a text must not be cut there."""
        new, self.codes.new = self.codes.new, []
        if not new:
            return
        opening = [k for k, c in enumerate(new) if c[:1] == " "]
        later = [k for k, c in enumerate(new) if (w := c[1:2] if c[:1] == "\n" else c[:1]) and not w.isspace()]
        lengths, starts = np.full(len(new), -1, np.int64), np.zeros(len(new), np.int64)
        parts = [self.ids]
        if later:
            chunks = [c if (c := new[k])[0] == "\n" else " " + c for k in later]
            found = np.array(self.tokenizer.encode_batch_fast(["".join(chunks)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.cumsum(np.fromiter((len(c.encode()) for c in chunks), np.int64, len(chunks)))
            lengths[later] = np.bincount(np.searchsorted(ends, np.cumsum(self.widths[found])), minlength=len(later))
            parts.append(found)
        texts = [new[k][1:] for k in opening]
        for k, found in zip(opening, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            lengths[k] = len(found)
            parts.append(np.array(found.ids, np.uint32))
        order = np.array(later + opening, np.int64)
        starts[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, lengths)
        self.ids = np.concatenate(parts)

    def _number(self, chunks: list[str]) -> np.ndarray:
        chunks[0] = " " + chunks[0]
        return np.fromiter(map(self.codes.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and each text's count.
        A null text counts as empty."""
        if len(self.codes) > MAX_CACHED:
            self._forget()
        codes = [self._number([text] if any(s in text for s in self.special) else cut(text)) if text else np.zeros(0, np.int64)
                 for text in texts]
        self._learn()
        wide = [k for k, own in enumerate(codes) if len(own) and self.lengths[own].min() < 0]
        for k in wide:
            codes[k] = self._number(BEFORE_WORD.split(texts[k]))
        self._learn()
        counts = np.fromiter(map(len, codes), np.int64, len(codes))
        codes = np.concatenate([np.zeros(0, np.int64), *codes])
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[codes] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        totals = np.append(0, ends)[np.append(0, np.cumsum(counts))]
        return np.insert(ids, totals[1:], np.uint32(end_id)), np.diff(totals) + 1


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]

"""Token ids of whole texts, computed once per distinct word.

The tokenizer splits at white space before it merges anything, so a text's ids are
those of its words in order.  Each worker keeps the ids of words that it has met.
"""

from __future__ import annotations

import functools
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridledger.llm.words import split_words

#: Words whose ids a worker remembers before it sets them aside; it forgets those not met until the next time.
REMEMBERED_WORDS = 300_000
#: Text bytes encoded at once; ids and their places take some twenty times as much memory.
ENCODED_BYTES = 2 << 20
#: New words that are encoded as one text.
JOINED_WORDS = 1000
#: A mark of these after an ASCII letter or digit starts a split of its own.
_IS_MARK = np.isin(np.arange(256), list(b".,!?;:*#$%&"))
_IS_PLAIN = np.isin(np.arange(256), list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def _parts(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words without blanks, cut before marks, as a dictionary array; and where each text's parts start.

    ``lower`` maps A-Z to a-z, but for letters before a non-ASCII character: it may be an
    accent, and some letters form one character with it in lower case only.
    """
    words = split_words(texts)
    if lower:
        capital = (words.data >= 65) & (words.data <= 90)
        capital[:-1] &= words.data[1:] < 128
        words.data[capital] += 32
    starts = words.offsets - np.arange(len(words.offsets))
    inner = np.ones(len(words.data), bool)
    inner[words.offsets[1:] - 1] = False
    data = words.data[inner]
    opens = np.zeros(len(data) + 1, bool)
    opens[1:-1] = _IS_MARK[data[1:]] & _IS_PLAIN[data[:-1]]
    opens[starts] = True
    offsets = np.flatnonzero(opens)
    parts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return parts.dictionary_encode(), np.searchsorted(offsets, starts[words.bounds])


class TextEncoder:
    """Ids of a ``tokenizers`` file whose splits never cross white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._closes = np.zeros(self.vocabulary, bool)
        self._closes[[i for piece, i in self._tokenizer.get_vocab().items() if suffix and piece.endswith(suffix)]] = True
        letters, normalizer = string.ascii_uppercase, self._tokenizer.normalizer
        self._lower = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values() if t.content.lower() != t.content.upper()]
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _ids_of(self, parts: list[str]) -> list[bytes]:
        """The ids of each part.  Plain words are encoded together, as each has one id that closes it."""
        found = {}
        plain = [p for p in parts if p.isalpha()] if self._closes.any() else []
        for at in range(0, len(plain), JOINED_WORDS):
            some = plain[at : at + JOINED_WORDS]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            stops = (4 * np.flatnonzero(self._closes[ids]) + 4).tolist()
            if len(stops) == len(some):  # else some letter is more than one split in lower case
                data = ids.tobytes()
                found.update((p, data[a:b]) for p, a, b in zip(some, [0] + stops, stops))
        others = [p for p in parts if p not in found]
        if others:
            encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
            found.update((p, np.array(e.ids, np.uint32).tobytes()) for p, e in zip(others, encoded))
        return [found[p] for p in parts]

    def _remembered(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part, which only new ones need the tokenizer for."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        missing = [p for p in parts if p not in known]
        known.update((p, older[p]) for p in missing if p in older)
        new = [p for p in missing if p not in older]
        known.update(zip(new, self._ids_of([p.decode() for p in new])))
        return [known[p] for p in parts]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (one more than texts)."""
        parts, bounds = _parts(texts, self._lower)
        # Added tokens are found by their exact letters, so texts with anything like them keep theirs.
        if self._lower and any(pc.any(pc.match_substring(parts.dictionary, t, ignore_case=True)).as_py() for t in self._added):
            parts, bounds = _parts(texts)
        codes, ids = parts.indices.to_numpy(), self._remembered(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        if end_id is not None:
            codes = np.insert(codes, bounds[1:], len(ids))
            bounds = bounds + np.arange(len(bounds))
            ids.append(np.uint32(end_id).tobytes())
        found = pa.array(ids, pa.large_binary()).take(pa.array(codes))
        stops = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4
        return np.frombuffer(found.buffers()[2] or b"", np.uint32, stops[-1]), stops[bounds]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for the file at ``path``, which every executor can open."""
    return TextEncoder(path)

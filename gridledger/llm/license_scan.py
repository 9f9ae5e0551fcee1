"""Licence notices in text, by the Dice coefficient of word bigrams.

Only stretches of words whose bigrams mostly occur in some template are compared, from the
first such bigram to the last, so other text on the same line does not matter.  Dice
of at least ``t`` needs sizes within a factor ``t / (2 - t)`` of each other, which rules
out most templates before their bigrams are looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.license_texts import TEMPLATES
from gridledger.llm.words import chunks, split_words, texts_of

#: Steps from one template bigram to the next within a stretch; each gives stretches of its own to compare.
STEPS = (1, 4, 12, 40)

_EDGES = re.compile(r"^\W+|\W+$")


def _normal(word: str) -> str:
    """A word in lower case without the marks around it."""
    return _EDGES.sub("", word.lower())


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


class Templates:
    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        normal = [(name, [w for w in map(_normal, text.split()) if w]) for name, text in templates]
        self._bigrams = sorted(((len(b), name, b) for name, words in normal if (b := bigrams(words))), key=lambda t: (t[0], t[1]))
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for _, words in normal for w in words}), 1)}
        size = len(self.vocabulary) + 1
        self.pairs, self.whole = np.zeros((2, size * size), bool)  # bigrams of any template, and those that are one
        for count, _, found in self._bigrams:
            for a, b in found:
                self.pairs[self.vocabulary[a] * size + self.vocabulary[b]] = True
                self.whole[self.vocabulary[a] * size + self.vocabulary[b]] |= count == 1

    def best(self, words: list[str]) -> tuple[float, str] | None:
        """The most similar template (the first by name in a tie), if it is similar enough."""
        own = bigrams(words)
        factor, best = self.threshold / (2 - self.threshold) - 1e-9, None  # rounding must not rule out the threshold itself
        for size, name, found in self._bigrams:
            if size < factor * len(own):
                continue
            if size * factor > len(own):
                break
            dice = 2 * len(own & found) / (len(own) + size)
            if dice >= self.threshold and (best is None or (-dice, name) < (-best[0], best[1])):
                best = (dice, name)
        return best


def _scanner(templates: list[tuple[str, str]], threshold: float):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, threshold)
        size = len(known.vocabulary) + 1
        for batch in chunks(batches):
            split = pc.split_pattern(texts_of(batch.column("text")), "\n")
            starts, lines = split.offsets.to_numpy(), split.flatten()
            words = split_words(lines)
            codes, distinct = words.codes()
            names = [_normal(w.decode()) for w in distinct.to_pylist()]
            numbers = np.array([known.vocabulary.get(n, 0) if n else -1 for n in names] or [0])[codes]
            line = np.repeat(np.arange(len(lines)), np.diff(words.bounds))
            codes, numbers, line = (x[numbers >= 0] for x in (codes, numbers, line))  # marks alone are no words
            row = np.searchsorted(starts, line, "right") - 1
            pairs = numbers[:-1] * size + numbers[1:]
            hits = np.flatnonzero((row[1:] == row[:-1]) & known.pairs[pairs])
            whole = hits[known.whole[pairs[hits]]]
            stretches = set(zip(whole.tolist(), (whole + 1).tolist()))
            # A notice may be wrapped over several lines, so stretches are cut by text and by line.
            for part, inside in ((row, hits), (line, hits[line[hits] == line[hits + 1]])):
                for step in STEPS if len(inside) else ():
                    opens = np.flatnonzero(np.concatenate([[True], (np.diff(inside) > step) | (np.diff(part[inside]) > 0)]))
                    closes = np.append(opens[1:], len(inside)) - 1
                    first, last, found = inside[opens], inside[closes] + 1, closes - opens + 1
                    near = (found > 1) & (2 * found >= last - first)
                    stretches |= set(zip(first[near].tolist(), last[near].tolist()))
            similar = []
            for a, b in stretches:
                if best := known.best([names[c] for c in codes[a : b + 1].tolist()]):
                    similar.append((-best[0], a - b, a, b, best[1]))
            out, taken = [], np.zeros(len(codes), bool)
            for dice, _, a, b, name in sorted(similar):  # the most similar stretch first, then the longest
                if not taken[a : b + 1].any():
                    taken[a : b + 1] = True
                    k = int(row[a])
                    out.append((batch.column("doc_id")[k].as_py(), int(line[a] - starts[k]), int(line[b] - starts[k]), name, -dice))
            if out:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "first_line", "last_line", "license", "dice"])

    return scan


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``first_line``, ``last_line`` (from 0), ``license`` and ``dice`` of each notice in ``text``.

    Null and empty texts have none.  Rows without a ``doc_id`` or with a repeated one are scanned like all others.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scanner(templates, threshold), "doc_id long, first_line int, last_line int, license string, dice double")

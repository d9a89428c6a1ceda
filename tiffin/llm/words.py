"""Words and word sequences of whole texts as 64-bit hashes, computed with numpy.

A word's hash is a polynomial over its bytes, read off running sums, so a text costs a
few array passes and no Python loop over words. Two ways of cutting words are offered:

* ``folded_words``: lower-cased letters and digits; punctuation, symbols and white space
  separate. In scripts written without spaces, each letter with its marks is a word. Used
  where texts should match in spite of small changes.
* ``plain_words``: everything but ASCII white space, unchanged.

Hashes don't depend on the process, so rows hashed by different executors compare.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np

#: Bytes hashed at once; memory is about forty times this, whatever a text's length.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PUNCTUATION = np.array([b < 0x80 and chr(b).isprintable() and not chr(b).isalnum() and b != 0x20 for b in range(256)])
_LETTER_OR_DIGIT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Han, kana and bopomofo, Thai, Lao, Burmese and Khmer: written without spaces between words.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x312F), (0x31A0, 0x31BF),
             (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)]
#: Characters of a text that are cut into words at once.
_CUT = 1 << 18
_powers = {}


def _one_of(codes, more: str = "") -> str:
    return f"[{''.join(re.escape(chr(code)) for code in codes)}{more}]"


def _kind(code: int) -> str:
    return unicodedata.category(chr(code))[0]


# Beyond 16 bits, only the blocks of pictographs and of Han count: as one range each, they cost little per character.
_SEPARATOR = re.compile(_one_of((c for c in range(0x80, 0x10000) if _kind(c) in "PSZ" or c in (0x85, 0x200B)), "\U0001F000-\U0001FAFF"))
_MARK = re.compile(_one_of(c for c in range(0x80, 0x10000) if _kind(c) == "M") + "*")
_LETTER = re.compile(_one_of((c for low, high in _UNSPACED for c in range(low, high + 1)
                              if _kind(c) in "LN" and not chr(c).isdecimal()), "\U00020000-\U0003FFFF") + _MARK.pattern)


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, 4096), base, np.uint64)
        table[0] = 1
        _powers[int(base)] = table = np.cumprod(table, dtype=np.uint64)
    return table[:size]


def _block_hashes(data: np.ndarray, word_byte: np.ndarray) -> np.ndarray:
    inside = word_byte[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts])


def _hashes(data: bytes, word_byte: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    if len(codes) <= BLOCK:
        return _block_hashes(codes, word_byte)
    parts, at = [], 0
    while at < len(codes):
        end = min(at + BLOCK, len(codes))
        while end < len(codes) and word_byte[codes[end]]:  # never cut a word
            end += 1
        parts.append(_block_hashes(codes[at:end], word_byte))
        at = end
    return np.concatenate(parts)


def _spaced(text: str) -> str:
    """``text`` with spaces for separators beyond ASCII and around letters that are words."""
    parts, at = [], 0
    while at < len(text):
        end = _MARK.match(text, at + _CUT).end()  # never cut a letter from its marks
        parts.append(_LETTER.sub(r" \g<0> ", _SEPARATOR.sub(" ", text[at:end])))
        at = end
    return "".join(parts)


def folded_words(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words of ``text``; none for null."""
    text = (text or "").lower()
    return _hashes((text if text.isascii() else _spaced(text)).encode("utf-8", "replace"), _LETTER_OR_DIGIT)


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` as they stand; none for null."""
    return _hashes((text or "").encode("utf-8", "replace"), ~_SPACE)


def punctuation(text: str | None) -> np.ndarray:
    """Hashes of the runs of ASCII punctuation in ``text``; none for null."""
    return _hashes((text or "").encode("utf-8", "replace"), _PUNCTUATION)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by its first word.

    The hash is a polynomial over the words, so that its cost doesn't depend on ``length``.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(_BASE, len(words)), out=sums[1:])
    starts = np.arange(len(words) - length + 1)
    return mix((sums[length:] - sums[:-length]) * _power_table(_BASE_INVERSE, len(words))[starts])


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """Hashes of all runs of ``length`` folded words, repeats included.

    A shorter text is a single shingle of all its words; a text without words has none.
    """
    words = folded_words(text)
    return runs(words, min(length, len(words))) if len(words) else words

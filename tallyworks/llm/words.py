"""The two meanings of "word", as column expressions and on UTF-8 bytes, and hashes of word windows.

A *spaced word* is whatever stands between ASCII white space, which is what ``bytes.split`` gives.
A *plain word* is a run of digits, letters and non-ASCII characters, with A to Z in lower case.
"""

import string
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, translate

SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Two odd 64-bit multipliers with well-spread bits, for two independent polynomial hashes.
FIRST_HASH_BASE = 0xBF58476D1CE4E5B9
SECOND_HASH_BASE = 0x94D049BB133111EB

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


def text_or_empty() -> Column:
    """The ``text`` column, with null as the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """:func:`whole_text` in UTF-8."""
    return text_or_empty().cast("binary").alias("text")


def lower_ascii(text: Column) -> Column:
    """Turn A to Z into a to z, and leave every other character as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_words(text: Column, pattern: str) -> Column:
    """The array of all matches of a word pattern."""
    return regexp_extract_all(text, lit(pattern), 0)


def plain_text(text: bytes) -> bytes:
    """A text as its plain words, with only spaces between them."""
    return text.translate(_NORMALIZATION_TABLE)


def plain_words(text: bytes) -> list[bytes]:
    """The plain words of a text."""
    return plain_text(text).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(
    hashes: np.ndarray, length: int, base: int = FIRST_HASH_BASE
) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of every run of ``length`` consecutive word hashes.

    The rolling update is a difference of prefix sums, so the cost does not depend on ``length``.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64).cumprod()
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * inverse_powers, out=sums[1:])
    return (sums[length:] - sums[:-length]) * powers[length - 1 :]

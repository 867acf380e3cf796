"""Small test corpora and naive reference implementations of the operators.

All texts here are synthetic, including the deliberately corrupted ones.
"""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

DOCS_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve da"
) -> str:
    """Generate reproducible random sentences of synthetic words."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)
REPEATED_TEXT = generate_text("repeated", 80)

# Null and duplicate ids, duplicate rows, and null, blank, very long and special-character texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "word"),
    (5, LONG_TEXT),
    (6, REPEATED_TEXT),
    (6, REPEATED_TEXT),
    (7, REPEATED_TEXT),
    (7, generate_text("other text, same id", 60)),
    (None, REPEATED_TEXT),
    (None, None),
    (
        -8,
        "ÉCOLE İstanbul \N{KELVIN SIGN} a\xa0b\x00c \x1f \N{GRINNING FACE} 漢字 12,5 \x85 x",
    ),
    (2**62, "x" * 30_000),
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def expected_window_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Remove word windows that also appear in a document with a lower id.

    Returns ``(doc_id, n_words, n_removed, remaining_words)`` for each row.
    """
    min_doc_ids: dict[int, int] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for window_hash in map(
                hash, windows(split_on_whitespace(text), window_size)
            ):
                min_doc_ids[window_hash] = min(
                    doc_id, min_doc_ids.get(window_hash, doc_id)
                )
    results = []
    for doc_id, text in rows:
        words, removed_indices = split_on_whitespace(text), set()
        for start, window_hash in enumerate(map(hash, windows(words, window_size))):
            if doc_id is not None and min_doc_ids[window_hash] < doc_id:
                removed_indices.update(range(start, start + window_size))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return results


def expected_duplicate_groups(rows: Iterable[tuple], shingle_size: int) -> list[tuple]:
    """Cluster near-duplicates (Jaccard similarity of at least 0.8) by comparing all pairs.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for each document.
    """
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace(ascii_lower(text))
        shingles[doc_id] = (
            set(windows(words, min(shingle_size, len(words)))) if words else set()
        )
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            roots[a] != roots[b]
            and overlap
            and 100 * overlap >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (id_, len(shingles[id_]), roots[id_], roots[id_] == id_) for id_ in shingles
    ]

"""Column expressions for trimming, normalizing and splitting names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    regexp_replace,
    rtrim,
    split,
    translate,
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches an honorific at the start of a candidate's column header.
HONORIFIC = r"^(M\.|Mme) "


def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase letter in the alphabetic scripts to its base letter."""
    accent_map = {}
    for letter in map(chr, range(0xC0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and letter.islower():
            accent_map[letter] = base
    return accent_map


_ACCENT_MAP = _build_accent_map()


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Lowercase the text and strip both precomposed and combining accents."""
    normalized = translate(
        lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return regexp_replace(normalized, r"\p{M}", "")


def match_key(text: Column | str) -> Column:
    """Build the warehouse's text comparison key, which ignores case, accents and trailing spaces.

    A plain string key is used instead of an ICU collation because it hashes and sorts as bytes, can
    be stored as a column, and keeps a no-break space distinct from a regular space.
    """
    return fold(rtrim(text))


def match_key_of(value: str) -> Column:
    """Return the :func:`match_key` of a Python string as a literal column.

    Use this instead of ``match_key(lit(value))``. Spark constant-folds that expression using a
    buffer that is not thread-safe when queries sharing the expression are planned concurrently.
    """
    normalized = value.rstrip(" ").lower().translate(str.maketrans(_ACCENT_MAP))
    return lit(
        "".join(c for c in normalized if not unicodedata.category(c).startswith("M"))
    )


def candidate_name(header: Column | str) -> Column:
    """Extract the name from a column header by removing one leading honorific, then trimming."""
    return trim_whitespace(regexp_replace(header, HONORIFIC, ""))


def full_name(nom: Column | str, prenom: Column | str) -> Column:
    """Format a stored candidate's name to match the manually curated lookup tables."""
    return concat(rtrim(nom), lit(" "), rtrim(prenom))


def family_name(name: Column | str) -> Column:
    """Extract the surname: the uppercase words of a full name, in any position."""
    return array_join(F.filter(_split_words(name), _is_uppercase), " ")


def given_name(name: Column | str) -> Column:
    """Extract the given name: the words of a full name not selected by :func:`family_name`."""
    return array_join(
        F.filter(_split_words(name), lambda word: ~_is_uppercase(word)), " "
    )


def _split_words(text: Column | str) -> Column:
    return array_remove(split(text, r"\p{IsWhite_Space}+"), "")


def _is_uppercase(word: Column) -> Column:
    return word.rlike(r"\p{Lu}") & ~word.rlike(r"\p{Ll}")

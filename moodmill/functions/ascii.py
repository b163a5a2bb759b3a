"""Column expressions for converting text to ASCII."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, when

from moodmill.functions.text import has_non_ascii, replace_each

# ASCII equivalents for typographic punctuation and letters with no Unicode decomposition.
TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "«": "<<",
    "»": ">>",
    "–": "-",
    "—": "--",
    "…": "...",
}

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_letters
}
_SPACES = dict.fromkeys(map(chr, [0xA0, *range(0x2000, 0x200B)]), " ")
_ASCII_REPLACEMENTS = _BASE_LETTERS | _SPACES | TRANSLITERATIONS


def drop_non_ascii(text: Column) -> Column:
    """Remove all non-ASCII characters."""
    return regexp_replace(text, r"\P{ASCII}+", "")


def fold_to_ascii(text: Column) -> Column:
    """Transliterate Latin letters, typographic punctuation and spaces; drop other non-ASCII."""
    single_char = {
        old: new for old, new in _ASCII_REPLACEMENTS.items() if len(new) == 1
    }
    multi_char = {old: new for old, new in _ASCII_REPLACEMENTS.items() if len(new) > 1}
    folded = replace_each(
        translate(text, "".join(single_char), "".join(single_char.values())), multi_char
    )
    return when(has_non_ascii(text), drop_non_ascii(folded)).otherwise(text)

"""Column expressions for individual text cleaning steps.

A regex is far more expensive than a substring check, and most posts need only a few steps, so
each step first checks whether it applies. This references the input expression more than once, so
chain steps with `moodmill.operators.cleaning.rewrite`, which evaluates each step only once.
"""

import operator
import string
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Regex character class body: Unicode whitespace and the four ASCII separators.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Placeholder tokens for links and mentions.
LINK_MASK = "URL"
MENTION_MASK = "USERTAGGING"
MENTION_TAG = "AT_USER"

# Quotation marks that are treated as separate tokens.
QUOTATION_MARKS = "‘’“”«»"

# Contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# HTML entities to decode. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

# Group 2 captures an unclosed tag and everything after it. That text is preserved, but consuming it
# stops the regex from rescanning to the end of the text from every later "<".
_MARKUP_PATTERN = r"(?is)<(?:!--.*?-->|(script|style)(?=[\s/>]).*?</\1\s*>|[a-z/!][^>]*+>)|(<[a-z/!][^>]*+)"

# For comments, scripts and styles: closing pattern -> what distinguishes the opener from a tag.
_BLOCK_OPENERS_BY_CLOSER = {
    "-->": "(?<=<!)--++",
    r"</script\s*>": "(?<=<)s(?=cript)",
    r"</style\s*>": "(?<=<)s(?=tyle)",
}
_REST_OF_WORD = rf"[^{WHITE_SPACE}]+"


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def _replace_if(
    condition: Column, text: Column, pattern: str, replacement: str
) -> Column:
    return when(condition, regexp_replace(text, pattern, replacement)).otherwise(text)


def _build_char_class(chars: str) -> str:
    """Build a regex class listing each character, which Java compiles to a lookup table."""
    return "[" + "".join(f"\\{char}" for char in chars) + "]"


def _escape_replacement(replacement: str) -> str:
    return replacement.replace("\\", r"\\").replace("$", r"\$")


def has_non_ascii(text: Column) -> Column:
    """Return whether the text contains a non-ASCII character."""
    return octet_length(text) != length(text)


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Replace each key of `replacements` with its value, in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def strip_markup(text: Column) -> Column:
    """Remove HTML comments, script and style elements, and tags. Keep a bare ``<``, as in ``<3``.

    An unclosed comment, script or style is treated as a tag. Openers after the last closer of their
    type are first rewritten as plain tags, which avoids repeated failed scans and keeps the running
    time linear.
    """
    normalized = text
    for closer, opener in _BLOCK_OPENERS_BY_CLOSER.items():
        normalized = regexp_replace(
            normalized, rf"(?is)(\A.*{closer}|(?<=>)[^>]++\z)|{opener}", "$1"
        )
    normalized = when(_contains_any(text, ["<!--", "<s", "<S"]), normalized).otherwise(
        text
    )
    has_markup = text.contains("<") & text.contains(">")
    return when(
        has_markup, regexp_replace(normalized, _MARKUP_PATTERN, "$2")
    ).otherwise(text)


def decode_entities(text: Column) -> Column:
    """Decode one level of `HTML_ENTITIES`."""
    return when(text.contains("&"), replace_each(text, HTML_ENTITIES)).otherwise(text)


def mask_links(text: Column, mask: str = LINK_MASK) -> Column:
    """Mask everything from ``www.``, ``http://`` or ``https://`` to the next whitespace."""
    pattern = rf"(?:www\.|https?://){_REST_OF_WORD}"
    return _replace_if(
        _contains_any(text, ["://", "www."]), text, pattern, _escape_replacement(mask)
    )


def mask_mentions(text: Column, mask: str = MENTION_MASK) -> Column:
    """Mask everything from ``@`` to the next whitespace."""
    return _replace_if(
        text.contains("@"), text, f"@{_REST_OF_WORD}", _escape_replacement(mask)
    )


def unwrap_hashtags(text: Column) -> Column:
    """Replace ``#tag`` with ``tag``."""
    return _replace_if(text.contains("#"), text, f"#({_REST_OF_WORD})", "$1")


def delete_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters without inserting spaces."""
    return regexp_replace(text, _build_char_class(string.punctuation), "")


def detach_punctuation(text: Column) -> Column:
    """Add spaces around every ASCII punctuation character except the underscore."""
    return regexp_replace(
        text, _build_char_class(string.punctuation.replace("_", "")), " $0 "
    )


def plain_separators(text: Column) -> Column:
    """Normalize all whitespace to plain spaces and add spaces around `QUOTATION_MARKS`."""
    pattern = rf"[^ -~](?:(?<=[{WHITE_SPACE}])|(?<=([{QUOTATION_MARKS}])))"
    return _replace_if(
        has_non_ascii(text) | text.rlike(r"\p{Cntrl}"), text, pattern, " $1 "
    )


def split_fused_words(text: Column) -> Column:
    """Split each of the `CONTRACTIONS` in space-separated text into two tokens."""
    pattern = rf"(?<![^ ])(?=(?:{'|'.join(CONTRACTIONS)})(?![^ ]))..."
    return _replace_if(_contains_any(text, CONTRACTIONS), text, pattern, "$0 ")


def split_tokens(text: Column, unwanted: Sequence[str]) -> Column:
    """Split text on spaces, dropping empty and `unwanted` tokens."""
    return remove_tokens(split(text, " "), ["", *unwanted])


def remove_tokens(tokens: Column, unwanted: Sequence[str]) -> Column:
    """Remove the `unwanted` tokens, preserving order and duplicates among the rest."""
    return F.filter(tokens, lambda token: ~token.isin(*unwanted))


def lowercase_tokens(tokens: Column) -> Column:
    """Lowercase the tokens. An empty array yields a single empty-string token."""
    return split(lower(array_join(tokens, " ")), " ")


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern`, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace without normalizing the tokens."""
    return find_all(text, _REST_OF_WORD)


def contains_keyword(text: Column, *keywords: str) -> Column:
    """Return whether the text contains any keyword as a whole word, ignoring ASCII case."""
    if not keywords:
        return lit(False)
    alternation = "|".join(
        r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E" for word in keywords
    )
    return text.rlike(rf"(?i)(?=(?:{alternation})(?!\p{{Alnum}}))(?<!\p{{Alnum}})")

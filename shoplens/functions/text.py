"""Text column expressions: field splitting and the two tokenizers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as whitespace, written as a regex class
# body: the ASCII controls TAB..CR, the four information separators 0x1C-0x1F,
# space, NEL, NBSP and the Unicode space separators, line and paragraph separators.
PY_WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Vocabulary tokens: maximal runs of two or more Unicode letters, decimal digits
# or underscores (the word-character rule of the usual bag-of-words tokenizer).
VOCAB_TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split on a literal separator the way Java's ``String.split`` does.

    Empty tokens inside the string and at its start stay, trailing empty tokens
    are dropped, an empty string gives one empty token and a string made only of
    separators gives no token at all. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    quoted = re.escape(sep)
    # A regular expression would look at a long run of separators again from each of its characters.
    trailing = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(trailing == "", F.array().cast("array<string>"))
        .otherwise(F.split(trailing, quoted, -1))
    )


def split_all(col: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping every field, trailing empties too."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def whitespace_tokens(col: Column | str) -> Column:
    """Tokens between runs of whitespace, case kept (Python's ``str.split()``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(f"[^{PY_WHITESPACE_CLASS}]+"), F.lit(0))


def vocab_tokens(col: Column | str) -> Column:
    """Lower-cased vocabulary tokens of a text (see ``VOCAB_TOKEN_PATTERN``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(VOCAB_TOKEN_PATTERN), F.lit(0))


def strip_ascii_controls(col: Column | str) -> Column:
    """Java ``String.trim``: drop leading and trailing chars <= U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_py_whitespace(col: Column | str) -> Column:
    """Python ``str.strip()``: drop surrounding Unicode whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    ws = PY_WHITESPACE_CLASS
    return F.regexp_replace(c, f"^[{ws}]+|[{ws}]+\\z", "")

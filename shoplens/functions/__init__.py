"""Column expressions shared by the jobs."""

from shoplens.functions.binary import (
    be_bytes_to_int,
    be_bytes_to_long,
    int_to_be_bytes,
    is_utf8,
    utf8_bytes,
    utf8_text,
)
from shoplens.functions.calendar import calendar_dimension
from shoplens.functions.text import (
    split_all,
    split_keep_inner,
    strip_ascii_controls,
    strip_py_whitespace,
    vocab_tokens,
    whitespace_tokens,
)

__all__ = [
    "be_bytes_to_int",
    "be_bytes_to_long",
    "calendar_dimension",
    "int_to_be_bytes",
    "is_utf8",
    "split_all",
    "split_keep_inner",
    "strip_ascii_controls",
    "strip_py_whitespace",
    "utf8_bytes",
    "utf8_text",
    "vocab_tokens",
    "whitespace_tokens",
]

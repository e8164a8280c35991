"""Column expressions used by the operators: tokenising, title keys, number text."""

from linkgraph.functions.text import (
    TOKEN_PATTERN,
    empty_strings,
    has_token,
    java_double_text,
    namespace,
    nfc,
    score_key,
    tokens,
    upper_first,
)

__all__ = [
    "TOKEN_PATTERN",
    "empty_strings",
    "has_token",
    "java_double_text",
    "namespace",
    "nfc",
    "score_key",
    "tokens",
    "upper_first",
]

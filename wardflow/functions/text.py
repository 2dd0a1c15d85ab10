"""Normalisation of clinical free text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, replace, trim

# Whitespace characters, the punctuation to preserve, and the de-identified form header as it appears
# after its placeholders and colons are removed.
_WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
_PUNCTUATION = ".,!?;"
_FORM_HEADER = "name unit no admission date discharge date date of birth "

# Both patterns anchor at the end of the previous match and first skip a run of allowed ASCII characters.
# Java checks an enumerated character class with one table lookup, which makes cleaning over twice as fast
# as matching Unicode classes at every position.
_ALLOWED_ASCII_CHARS = string.ascii_letters + string.digits + _PUNCTUATION
_UP_TO_BLANK_OR_SYMBOL = (
    rf"\G([{_ALLOWED_ASCII_CHARS} \n]*+)(?:___+|([\p{{L}}\p{{N}}_{_WHITE_SPACE}])|.)"
)
_UP_TO_IRREGULAR_SPACE = (
    rf"\G((?: ?[{_ALLOWED_ASCII_CHARS}]++|[^{_WHITE_SPACE}])*+)[{_WHITE_SPACE}]+"
)


def clean_text(text: Column) -> Column:
    """Normalise text to lowercase words, numbers and sentence punctuation, separated by single spaces.

    De-identification placeholders (`___`), symbols and the form header are removed, and null becomes ''.
    Not idempotent, so apply it only once: removing symbols can join underscores into a new placeholder.
    """
    cleaned = lower(
        regexp_replace(coalesce(text, lit("")), _UP_TO_BLANK_OR_SYMBOL, "$1$2")
    )
    single_spaced = trim(regexp_replace(cleaned, _UP_TO_IRREGULAR_SPACE, "$1 "))
    return replace(single_spaced, lit(_FORM_HEADER))

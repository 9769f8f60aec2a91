"""Text helpers: decoding payload bytes, trimming, tokenizing, field splits."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing characters U+0000..U+0020 (control characters and space),
# the set a JVM String.trim() removes.  \z anchors at the very end, so a
# final line terminator is not treated specially.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def decode_utf8(payload: Column) -> Column:
    """Bytes -> text as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def strip_control(text: Column) -> Column:
    """Remove control characters and spaces (U+0000..U+0020) at both ends.

    A no-break space (U+00A0) or other Unicode spaces are kept.
    """
    return F.regexp_replace(text, _CONTROL_EDGES, "")


def split_keep_inner(text: Column, separator: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields only.

    Leading and inner empty fields stay, as with a JVM ``String.split``.
    An empty input gives one empty field.
    """
    sep = re.escape(separator)
    return F.split(F.regexp_replace(text, f"(?:{sep})+\\z", ""), sep, -1)


def tokens(line: Column) -> Column:
    """Word tokens of a line, split on single U+0020 spaces.

    '' gives [''], a line of spaces gives [], trailing spaces are dropped,
    leading and doubled spaces give empty tokens.  Tabs, no-break spaces,
    punctuation, case and Unicode form stay inside tokens.  NULL gives NULL
    (so ``explode`` yields no rows).
    """
    kept = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
             .when(kept == "", F.array().cast("array<string>"))
             .otherwise(F.split(kept, " ", -1)))


def second_field(line: Column, separator: str = ",") -> Column:
    """Second field of a separated record, untrimmed; NULL when there is none.

    Trailing empty fields are dropped first, so ``'20180402,'`` has no
    second field.  No quoting is recognised.
    """
    return F.get(split_keep_inner(line, separator), 1)

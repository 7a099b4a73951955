"""Strict percent-decoding of query text.

``%XX`` is one byte, '+' is a space, and the decoded bytes must be valid
UTF-8.  Spark's ``url_decode`` replaces invalid UTF-8 with U+FFFD instead of
failing, so validity is checked first on the escaped text itself: every run of
escapes of bytes >= 0x80 must spell well-formed UTF-8 sequences (RFC 3629
table), and every '%' must start a two-digit hex escape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_C = "%[89ab][0-9a-f]"  # continuation byte 80..BF
# Well-formed escaped UTF-8 sequences (RFC 3629, section 4).
_UTF8_ESCAPED = "(?i)" + "|".join([
    "%[0-7][0-9a-f]",
    "%(?:c[2-9a-f]|d[0-9a-f])" + _C,
    "%e0%[ab][0-9a-f]" + _C,
    "%(?:e[1-9a-c]|e[ef])" + _C + _C,
    "%ed%[89][0-9a-f]" + _C,
    "%f0%(?:9[0-9a-f]|[ab][0-9a-f])" + _C + _C,
    "%f[1-3]" + _C + _C + _C,
    "%f4%8[0-9a-f]" + _C + _C,
])
_MALFORMED = "%(?![0-9A-Fa-f]{2})"
_HIGH_BYTE = "(?i)%[89a-f][0-9a-f]"


def decodable(text: Column) -> Column:
    """True when ``text`` percent-decodes to valid UTF-8 (null stays null)."""
    leftover = F.regexp_replace(text, _UTF8_ESCAPED, "")
    checked = ~text.rlike(_MALFORMED) & ~leftover.rlike(_HIGH_BYTE)
    # Most values hold no escape at all: skip the regular expressions for them.
    return F.when(text.isNull(), F.lit(None).cast("boolean")).when(~text.contains("%"), F.lit(True)) \
        .otherwise(checked)


def strict_url_decode(text: Column) -> Column:
    """Decoded text, or null when ``text`` is not decodable."""
    return F.when(decodable(text), F.try_url_decode(text))

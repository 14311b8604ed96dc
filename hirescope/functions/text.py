"""Column expressions for posting text: cleaning, market codes, fingerprints.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with the literal regular expressions compiled once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup span: '<', one or more characters other than '>', then '>'.
TAG_SPAN = "<[^>]+>"

# HTML entities decoded after markup is stripped, in this order, one pass each.
HTML_ENTITIES = [
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
]

# Unicode White_Space code points plus the separators U+001C-U+001F, which
# Python also treats as white space. Those beyond Latin-1 lie in one range that
# is asked first, so that most characters are passed over after one comparison.
WHITESPACE_CLASS = (
    r"[ \t\n\x{0B}\f\r\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\x{A0}"
    r"[\x{1680}-\x{3000}&&[\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]]]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Separator between the parts of a fingerprint, and the description prefix
# that takes part in it.
FINGERPRINT_SEPARATOR = "|||"
FINGERPRINT_PREFIX = 200
NULL_COUNTRY_TOKEN = "none"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip markup, decode the five entities, collapse white space, trim.

    Markup goes first, so an encoded tag such as ``&lt;b&gt;`` survives as
    ``<b>``. The result is never NULL.
    """
    x = F.coalesce(_col(c), F.lit(""))
    x = F.regexp_replace(x, TAG_SPAN, " ")
    for entity, char in HTML_ENTITIES:
        x = F.replace(x, F.lit(entity), F.lit(char))
    x = F.regexp_replace(x, WHITESPACE_RUN, " ")
    return F.trim(x)


def market(c: Column | str) -> Column:
    """Market code as queried: lower-cased and trimmed, NULL kept."""
    return F.lower(F.trim(_col(c)))


def fingerprint(title_clean: Column | str, company_clean: Column | str,
                country: Column | str, description_clean: Column | str,
                prefix: int = FINGERPRINT_PREFIX) -> Column:
    """MD5 hex of lower title, lower company, market and description prefix.

    Location, salary and text after ``prefix`` cleaned characters do not take
    part, so reposts that differ only in those collapse to one fingerprint.
    """
    parts = [
        F.lower(_col(title_clean)),
        F.lower(_col(company_clean)),
        F.coalesce(market(country), F.lit(NULL_COUNTRY_TOKEN)),
        F.substring(F.lower(_col(description_clean)), 1, prefix),
    ]
    return F.md5(F.concat_ws(FINGERPRINT_SEPARATOR, *parts))


def tag_text(title_clean: Column | str, description_clean: Column | str) -> Column:
    """The text skills are searched in: clean title, a space, clean description."""
    return F.concat(_col(title_clean), F.lit(" "), _col(description_clean))


def sealed_json(c: Column | str) -> tuple[Column, Column]:
    """A text as the first element of a JSON array that ends in a seal, and the seal.

    JSON readers ignore what follows a complete value. Only a text that is one
    whole value leaves its seal as the second element: no text can hold its own
    checksum.
    """
    seal = F.md5(_col(c))
    return F.concat(F.lit("["), _col(c), F.lit(',"'), seal, F.lit('"]')), seal


def regex_trim(c: Column | str) -> Column:
    """Trim every kind of white space (``trim`` alone only removes spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")

"""Text rules for names, emails and passwords.

Lengths count characters before trimming. Trimming removes Unicode white space
at both ends, including the information separators U+001C..U+001F that
Python-style stripping also removes; Spark's ``trim`` only removes spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\z"
_DOMAIN = r"^[\p{L}\p{M}\p{Nd}-]+(\.[\p{L}\p{M}\p{Nd}-]+)+\z"


def trim_unicode(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    return trim_unicode(c) == F.lit("")


def email_ok(c: Column) -> Column:
    """One '@' splitting a non-empty local part and a dotted domain, no white space."""
    domain = F.substring_index(c, "@", -1)
    return F.coalesce(c.rlike(_EMAIL_SHAPE) & domain.rlike(_DOMAIN), F.lit(False))


def normalise_email(c: Column) -> Column:
    """Lower-case the domain only; the local part is kept as given."""
    return F.concat(F.substring_index(c, "@", 1), F.lit("@"), F.lower(F.substring_index(c, "@", -1)))


def password_ok(c: Column) -> Column:
    """8 to 128 characters with an ASCII letter and a decimal digit of any script."""
    n = F.length(c)
    return F.coalesce((n >= 8) & (n <= 128) & c.rlike("[A-Za-z]") & c.rlike(r"\p{Nd}"), F.lit(False))


def name_ok(c: Column, max_len: int = 100) -> Column:
    n = F.length(c)
    return F.coalesce((n >= 1) & (n <= max_len) & ~is_blank(c), F.lit(False))

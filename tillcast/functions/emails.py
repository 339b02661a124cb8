"""Feature extraction from raw, user-entered email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a local part, one @ and two or more dot-separated labels, with optional surrounding
# whitespace. Possessive quantifiers prevent backtracking, so very long input is matched in
# linear time without overflowing the stack.
_EMAIL_PATTERN = (
    r"\A[ \t\r\n]*+[^@ \t\r\n]++@([^@. \t\r\n]++(?:\.[^@. \t\r\n]++)++)[ \t\r\n]*+\z"
)


def email_domain(email: Column) -> Column:
    """Return the lowercase domain, or null if the address is malformed."""
    return F.lower(F.get(F.regexp_extract_all(email, F.lit(_EMAIL_PATTERN), 1), 0))


def domain_suffix(domain: Column) -> Column:
    """Return the top-level domain (the last label)."""
    return F.substring_index(domain, ".", -1)

"""Name normalisation and tokenisation for exact and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's \p{Punct}).
ASCII_PUNCTUATION = r"\p{Punct}"
# Space, tab, newline, vertical tab, form feed and carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]{2,}"
WHITESPACE = r"[ \t\n\x0B\f\r]+"
# Characters up to U+0020 at either end, as Java's String.trim strips them.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def normalize_text(c: Column | str) -> Column:
    """Lower-case, delete ASCII punctuation, squeeze white-space runs, trim.

    Accents, curly quotes and other non-ASCII marks survive, and so does a
    single inner tab.  NULL stays NULL.  The result is idempotent.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = F.lower(c)
    out = F.regexp_replace(out, ASCII_PUNCTUATION, "")
    out = F.regexp_replace(out, WHITESPACE_RUN, " ")
    return F.regexp_replace(out, EDGE_CONTROL, "")


def tokens(c: Column | str) -> Column:
    """White-space separated words of a (normalised) name; [] for an empty name."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(c, WHITESPACE), lambda t: t != F.lit(""))


def spread_null_key(key: Column | str, row_id: Column | str) -> Column:
    """A join key that never matches when ``key`` is NULL, yet spreads.

    NULL keys of an outer join's preserved side would all hash to one task;
    replacing them with a per-row value that starts with U+0001 spreads them
    over all tasks.  A normalised name can never start with U+0001 (it is
    trimmed of characters up to U+0020), so no false match is possible.
    """
    key = F.col(key) if isinstance(key, str) else key
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.coalesce(key, F.concat(F.lit("\u0001"), row_id.cast("string")))

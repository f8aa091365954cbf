"""Column expressions for dump lines, article bodies and link lines.

All of them are Spark built-ins, so they stay inside whole-stage code generation and run on the executors.
Regular expressions are Java patterns; ``\\z`` anchors at the very end, where ``$`` would also accept a
final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The field separator of an article dump line: title<====>id<====>body.
DUMP_SEPARATOR = "<====>"

# Characters that end a token: space, tab, line feed, carriage return and form feed. Vertical tab and
# no-break space are not among them.
TOKEN_BREAKS = r" \t\n\r\f"

# White space after the colon of a link line: space, tab, line feed, vertical tab, form feed, return.
LINK_SPACE = r"[ \t\n\x0B\f\r]"

DIGITS = r"^[0-9]+\z"


def dump_fields(line: Column) -> Column:
    """All fields of a dump line, empty ones included."""
    return F.split(line, DUMP_SEPARATOR, -1)


def field_count(fields: Column) -> Column:
    """Number of fields once trailing empty ones are dropped (0 for an empty line)."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(fields)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(fields, i) != "", i).otherwise(acc),
    )


def has_field_from(fields: Column, k: int) -> Column:
    """True when some field at 1-based position ``k`` or later is non-empty, i.e. at least ``k`` fields
    remain once trailing empty ones are dropped. Built from code-generated array functions only."""
    return F.array_join(F.slice(fields, k, F.greatest(F.size(fields), F.lit(1))), "") != ""


def is_digits(value: Column) -> Column:
    """True when ``value`` is one or more ASCII digits and nothing else."""
    return F.coalesce(value.rlike(DIGITS), F.lit(False))


def digits_to_long(value: Column) -> Column:
    """``value`` as a bigint when it is all ASCII digits, else null."""
    return F.when(is_digits(value), value.try_cast("bigint"))


def terms(text: Column) -> Column:
    """Normalised terms of a body, in order.

    Pieces are cut at space, tab, LF, CR and FF; every character that is not an ASCII letter or digit is
    deleted from a piece; it is lower-cased; empty pieces are dropped. Deleting first and then splitting at
    runs of break characters does all of this in two passes over the text; only the first and last piece
    can come out empty.
    """
    kept = F.regexp_replace(text, rf"[^A-Za-z0-9{TOKEN_BREAKS}]+", "")
    pieces = F.split(F.lower(kept), rf"[{TOKEN_BREAKS}]+", -1)
    return F.coalesce(F.array_remove(pieces, ""), F.array().cast("array<string>"))


def raw_tokens(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF, unchanged."""
    pieces = F.split(text, rf"[{TOKEN_BREAKS}]+", -1)
    return F.coalesce(F.array_remove(pieces, ""), F.array().cast("array<string>"))


def sentences(text: Column) -> Column:
    """Pieces of a body between occurrences of '. ', trailing empty pieces dropped.

    The last sentence keeps its own final period and anything after it.
    """
    trimmed = F.regexp_replace(text, r"(\. )+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\. ", -1))


def ngrams(words: Column, n: int) -> Column:
    """Runs of ``n`` adjacent entries of an array of terms, each joined by one space.

    ``words`` should be a column reference, not an expression, since it is read once per run.
    """
    if n == 1:
        return words
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - (n - 1), F.lit(0))) for k in range(n)]
    return F.transform(F.arrays_zip(*shifted), lambda run: F.concat_ws(" ", *[run[str(k)] for k in range(n)]))

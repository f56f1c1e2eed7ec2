"""Decoding of space-separated ``tag=value`` lines into ordered pairs.

Rules (the wire format the feeds use):

* a line of one or more spaces only decodes to an empty list;
* otherwise trailing spaces (0x20 only) are removed and the line is split
  at every single space; tabs and other white space are ordinary text;
* every token must contain ``=`` followed by a character other than ``=``;
  one bad token (empty, no ``=``, nothing after ``=``) voids the whole line
  and the result is null;
* a token's tag is the text before its first ``=``, its value the text after
  it up to the next ``=`` or the end: ``a=b=c`` gives (a, b), ``a==b`` gives
  (a, ''), ``=b`` gives ('', b).

Everything is a built-in column expression, so decoding runs inside the
JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid token holds "=" directly followed by something other than "=". Every
# part is possessive, so that a line is read once, without going back.
_TOKEN = r"[^ =]*+(?:=(?![^ =])[^ =]*+)*+=[^ =][^ ]*+"
# A decodable (right-trimmed, non-empty) line is valid tokens joined by single spaces.
_LINE = rf"^{_TOKEN}(?: {_TOKEN})*+\z"

PAIR_TYPE = "array<struct<tag:string,value:string>>"


def is_space_only(line: Column) -> Column:
    """True for a line made only of spaces (at least one)."""
    return line.rlike(r"^ +\z")


def decode_pairs(line: Column) -> Column:
    """Ordered ``array<struct<tag, value>>`` of a line, or null if undecodable.

    The validity test is one regular expression over the whole line (code
    generated); the split into pairs runs only for lines that pass.
    """
    trimmed = F.rtrim(line)
    tokens = F.split(trimmed, " ")
    pairs = F.transform(
        tokens,
        lambda t: F.struct(
            F.split_part(t, F.lit("="), F.lit(1)).alias("tag"),
            F.split_part(t, F.lit("="), F.lit(2)).alias("value"),
        ),
    )
    empty = F.array().cast(PAIR_TYPE)
    return (
        F.when(is_space_only(line), empty)
        .when(trimmed.rlike(_LINE), pairs)
        .otherwise(F.lit(None).cast(PAIR_TYPE))
    )


def last_tag_value(pairs: Column, tag: str) -> Column:
    """Value of the last pair whose tag equals ``tag`` (null if absent)."""
    hits = F.filter(pairs, lambda p: p["tag"] == F.lit(tag))
    return F.try_element_at(hits, F.lit(-1))["value"]


def tag_map(pairs: Column) -> Column:
    """``map<tag, value>`` of a pair list; a later token wins for a repeated tag."""
    kept = F.filter(
        pairs,
        lambda p, i: F.forall(
            F.slice(pairs, i + 2, F.size(pairs) - i - 1),
            lambda q: q["tag"] != p["tag"],
        ),
    )
    return F.map_from_entries(kept)


def is_undecodable(line: Column) -> Column:
    """True for a line that does not decode (and is not made of spaces only).

    Regular expressions only, so it is cheap to evaluate in a filter.
    """
    return ~is_space_only(line) & ~F.rtrim(line).rlike(_LINE)


def has_tag(line: Column, tag: str) -> Column:
    """Whether a (decodable) line holds a token whose tag is exactly ``tag``."""
    return F.concat(F.lit(" "), line).contains(f" {tag}=")


def line_tag_value(line: Column, tag: str) -> Column:
    """Value of the last token with tag ``tag`` of a decodable line, found by plain text search.

    Equals ``last_tag_value(decode_pairs(line), tag)`` on decodable lines
    (null when the tag is absent) but needs no array functions: the value
    follows the last `` tag=`` and runs to the next ``=`` or space.
    """
    rest = F.substring_index(F.concat(F.lit(" "), line), f" {tag}=", -1)
    return F.when(has_tag(line, tag), F.substring_index(F.substring_index(rest, " ", 1), "=", 1))

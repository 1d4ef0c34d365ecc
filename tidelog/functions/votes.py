"""Vote parsing rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The colours a vote may count for.
ALLOWED_COLOURS = ("red", "green", "blue")

# A delimited vote is the whole value: ASCII word characters, one comma, ASCII
# word characters. \A and \z anchor the entire text, so a trailing newline is
# rejected (Java's $ would accept it).
DELIMITED_VOTE = r"\A[A-Za-z0-9_]+,[A-Za-z0-9_]+\z"


def keyed_colour(value: Column) -> Column:
    """Lower-cased colour of a keyed vote, without trimming."""
    return F.lower(value)


def is_allowed(colour: Column) -> Column:
    return colour.isin(*ALLOWED_COLOURS)


def is_delimited_vote(value: Column) -> Column:
    """True when the value is exactly ``<word>,<word>`` in ASCII (null -> null)."""
    return value.rlike(DELIMITED_VOTE)


def vote_voter(value: Column) -> Column:
    """Field before the comma of a valid delimited vote."""
    return F.substring_index(value, ",", 1)


def vote_colour(value: Column) -> Column:
    """Field after the comma of a valid delimited vote (case kept)."""
    return F.substring_index(value, ",", -1)

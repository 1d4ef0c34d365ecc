"""Word rules for the text log, as JVM-side Column expressions.

Words are produced the way a Java stream application produces them with
``value.toLowerCase().split(" ")``:

* lower-casing is the full Unicode mapping (final sigma applies, capital
  dotted I becomes ``i`` plus a combining dot) -- Spark's ``lower`` does this;
* lines split on the space character U+0020 only; tabs, CR, LF and other
  spaces stay inside words;
* empty pieces before or between spaces are words (the empty word), trailing
  empty pieces are dropped, so an all-space line has no words and an empty
  line has one empty word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_text(text: Column) -> Column:
    """Locale-independent full Unicode lower-casing."""
    return F.lower(text)


def split_on_spaces(text: Column) -> Column:
    """Split on U+0020 with Java ``String.split(" ")`` semantics.

    Spark's ``split`` keeps trailing empty pieces, so trailing spaces are
    removed first (``rtrim`` trims U+0020 only). An empty line yields
    ``[""]``; a non-empty line of spaces yields ``[]``; null stays null.
    """
    trimmed = F.rtrim(text)
    return (F.when(text == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def words(text: Column) -> Column:
    """The ordered word list of one text value (lower-cased, then split)."""
    return split_on_spaces(lower_text(text))

"""Licence statements found by ordered signature rules, in DataFrame operations only.

Several hundred signatures are built from a table of licence families and
their versions. Each signature is tried only on texts that hold its keyword.
Where matches overlap, one that lies inside another of the same or a higher
priority is dropped: a full name with a version beats the bare name within it.

Words are compared, so case, punctuation and line breaks do not matter. A null
text counts as empty and has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import read_texts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything that is not part of a word: ASCII other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Texts without any of these hold no licence statement of any rule.
HINTS = ["licen", "permission", "redistribution", "reserved", "public domain", "creative commons", " apache ", " cc", "gpl", " mpl ", "wtfpl"]

# Label, keyword that a text must hold, name as a pattern over single-spaced
# lower-case words, and the versions that exist.
FAMILIES = [
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", ["1 0", "1 1", "2 0", "2"]),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e", ["1", "2", "3", "1 0", "2 0", "3 0"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "2", "3", "2 0", "3 0"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ["2 1", "3", "3 0"]),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ["2", "2 0"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2", "2 1", "3", "3 0"]),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ["1", "3", "3 0"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1", "3", "3 0"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ["1 1", "1 2", "1 3"]),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ["1 0", "1 1", "2 0"]),
    ("mpl", "mpl", r"mpl", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ["1 0", "2 0"]),
    ("cddl", "distribution", r"common development and distribution licen[cs]e", ["1 0", "1 1"]),
    ("cpl", "common", r"common public licen[cs]e", ["1 0"]),
    ("eupl", "european", r"european union public licen[cs]e", ["1 0", "1 1", "1 2"]),
    ("osl", "open", r"open software licen[cs]e", ["1 0", "2 0", "2 1", "3 0"]),
    ("afl", "academic", r"academic free licen[cs]e", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("artistic", "artistic", r"artistic licen[cs]e", ["1 0", "2 0"]),
    ("bsl", "boost", r"boost software licen[cs]e", ["1 0"]),
    ("busl", "business", r"business source licen[cs]e", ["1 1"]),
    ("zpl", "zope", r"zope public licen[cs]e", ["1 1", "2 0", "2 1"]),
    ("psf", "python", r"python software foundation licen[cs]e", ["2"]),
    ("php", "php", r"php licen[cs]e", ["3 0", "3 01"]),
    ("odbl", "database", r"open database licen[cs]e", ["1 0"]),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", ["1 0", "1 1"]),
    ("lppl", "latex", r"latex project public licen[cs]e", ["1 0", "1 2", "1 3"]),
    ("ms-pl", "microsoft", r"microsoft (?:public|reciprocal) licen[cs]e", ["1 0"]),
]
# Licences without versions: label, keyword, pattern.
PLAIN = [
    ("mit", "mit", r"(?:the )?mit licen[cs]e"), ("mit", "mit", r"licen[cs]ed under (?:the )?mit"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "bsd", r"(?:new |simplified |modified )?bsd licen[cs]e"), ("bsd-2-clause", "bsd", r"(?:bsd 2|2|two) clause(?: bsd)? licen[cs]e"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3|3|three) clause(?: bsd)? licen[cs]e"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"), ("wtfpl", "wtfpl", r"wtfpl"), ("zlib", "zlib", r"zlib licen[cs]e"),
    ("public-domain", "domain", r"(?:released into|dedicated to|in) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
]
CREATIVE_COMMONS = {"by": "attribution", "by sa": "attribution share ?alike", "by nc": "attribution non ?commercial",
                    "by nd": "attribution no ?deriv(?:ative)?s", "by nc sa": "attribution non ?commercial share ?alike",
                    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
VERSION = r"(?: only| or later)?(?: version| v)? ?v?"
# Priorities: a stated licence with its version, a name with its version, a name alone.
STATED, VERSIONED, NAMED = 3, 2, 1
GRANT = r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?"


def signatures() -> list[tuple[str, str, str, int]]:
    """All rules in order: ``(keyword, label, pattern, priority)``."""
    rules = []
    for label, keyword, name, versions in FAMILIES:
        for version in versions:
            full = f"{label}-{version.replace(' ', '.')}"
            rules += [(keyword, full, GRANT + name + VERSION + version, STATED), (keyword, full, name + VERSION + version, VERSIONED)]
        rules.append((keyword, label, name if "licen" in name.split("?")[-1] else GRANT + name, NAMED))
    for parts, name in CREATIVE_COMMONS.items():
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            full = f"cc-{parts.replace(' ', '-')}-{version.replace(' ', '.')}"
            rules += [(f"cc {parts} {version}", full, f"cc {parts} {version}", VERSIONED), (f"cc {parts} {version}", full, GRANT + f"cc {parts} {version}", STATED),
                      ("creative", full, f"creative commons {name} {version}", VERSIONED)]
        rules.append((f"cc {parts}", f"cc-{parts.replace(' ', '-')}", f"cc {parts}", NAMED))
    rules.append(("cc0", "cc0", r"cc0(?: 1 0)?", NAMED))
    return rules + [(keyword, label, pattern, NAMED) for label, keyword, pattern in PLAIN]


def matches(words: Column, rules: Column) -> Column:
    """Every match of ``rules`` whose keyword the text holds: ``first, last, priority, rule, label``.

    ``words`` has one space before and after each word and a mark in front. A
    match is marked at its first and last word, whose places then count words.
    """
    tried = F.transform(F.filter(rules, lambda r: F.contains(words, r["keyword"])), lambda r: F.struct(
        r.alias("rule"), F.split(F.regexp_replace(words, F.concat(F.lit("(?<= )("), r["pattern"], F.lit(")(?= )")), F.lit("<$1>")), " ").alias("marked")))
    hit = F.filter(tried, lambda t: F.exists(t["marked"], lambda w: F.startswith(w, F.lit("<"))))

    def places(marked: Column, has) -> Column:
        return F.filter(F.transform(marked, lambda w, i: F.when(has(w), i - 1)), lambda i: i.isNotNull())

    return F.flatten(F.transform(hit, lambda t: F.zip_with(
        places(t["marked"], lambda w: F.startswith(w, F.lit("<"))), places(t["marked"], lambda w: F.endswith(w, F.lit(">"))),
        lambda first, last: F.struct(first.alias("first"), last.alias("last"), t["rule"]["priority"].alias("priority"),
                                     t["rule"]["number"].alias("rule"), t["rule"]["label"].alias("label")))))


def outermost(found: Column) -> Column:
    """Drop each match that lies inside another of the same or a higher priority.

    Matches are taken by their start, longer ones first, while the furthest end
    so far is kept for each priority; equal ones go to the earlier rule.
    """
    ordered = F.array_sort(F.transform(found, lambda m: F.struct(
        m["first"].alias("first"), (-m["last"]).alias("back"), (-m["priority"]).alias("below"), m["rule"].alias("rule"), m["label"].alias("label"))))
    none = F.lit(-1)

    def take(state: Column, m: Column) -> Column:
        last, priority = -m["back"], -m["below"]
        reach = F.when(priority == NAMED, state["named"]).when(priority == VERSIONED, state["versioned"]).otherwise(state["stated"])
        further = [F.when(priority >= level, F.greatest(state[name], last)).otherwise(state[name]).alias(name)
                   for name, level in (("named", NAMED), ("versioned", VERSIONED), ("stated", STATED))]
        return F.struct(*further, F.when(last <= reach, state["kept"]).otherwise(F.concat(state["kept"], F.array(m))).alias("kept"))
    kept = "array<struct<first:int,back:int,below:int,rule:int,label:string>>"
    start = F.struct(none.alias("named"), none.alias("versioned"), none.alias("stated"), F.array().cast(kept).alias("kept"))
    return F.transform(F.aggregate(ordered, start, take)["kept"], lambda m: F.struct(
        m["first"].alias("first"), (-m["back"]).alias("last"), (-m["below"]).alias("priority"), m["label"].alias("label")))


def rule_table(rules: list[tuple[str, str, str, int]]) -> Column:
    """Rules as one constant array."""
    return F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(label).alias("label"), F.lit(p).alias("pattern"),
                              F.lit(n).alias("priority"), F.lit(i).alias("number")) for i, (k, label, p, n) in enumerate(rules)])


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, phrases, statements`` of every text.

    Both arrays hold ``first, last`` (word numbers from 0), ``priority`` and
    ``label``: the places of the fixed phrases, and the licence statements left
    after overlaps are resolved.
    """
    clean = F.trim(F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), BETWEEN, " "))
    texts = docs.select("doc_id", F.concat(F.lit("| "), clean, F.when(clean == "", "").otherwise(" ")).alias("words"))
    words = F.col("words")
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.contains(words, F.lit(hint))
    phrases = rule_table([(phrase, label, phrase, NAMED) for phrase, label in PHRASES.items()])
    nothing = F.array().cast("array<struct<first:int,last:int,priority:int,rule:int,label:string>>")
    found = texts.select(
        "doc_id", (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        F.when(hinted, matches(words, phrases)).otherwise(nothing).alias("phrases"),
        F.when(hinted, matches(words, rule_table(signatures()))).otherwise(nothing).alias("statements"))
    return found.withColumn("statements", outermost(F.col("statements")))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document; ``score`` is the strength of the best statement."""
    found = find_licences(read_texts(spark, tables_dir))
    phrases = F.col("phrases")
    base = F.transform(phrases, lambda m: m["label"])
    labels = F.array_union(base, F.transform("statements", lambda m: m["label"]))
    best = F.array_max(F.transform("statements", lambda m: m["priority"]))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["first"])).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(base))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(labels)).alias("labels"),
        F.coalesce(best / STATED, F.when(F.size(phrases) > 0, NAMED / STATED), F.lit(0.0)).alias("score"))

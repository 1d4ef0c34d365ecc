"""Removal of lines that many documents share, over an index of sorted runs.

A line's key is the line without white space at its ends, A to Z in lower case.
:class:`LineRuns` counts in how many documents each key stands. Each batch of
documents adds one run: the hashes of its keys with their counts, dealt and
sorted by hash. Before, the batch is anti-joined with every run by merging, which
leaves out the keys that a run already settles as common. When a level holds
``RUNS_PER_LEVEL`` runs, they are merged into one run of the next level, so a key
is rewritten only a few times however many batches come.

A null or empty text is one empty line. Empty lines have no key and always stay.
A repeated row counts as a document of its own, as does a row without an id. An
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import materialize, read_table
from tidelog.sources.topics import spread

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 2
BATCHES = 4
# Keys that hold more than this share of all line places are looked up without a shuffle.
HOT_SHARE = 1e-5
BLANKS = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["key", "key2"]


def line_keys(text: Column) -> Column:
    """The key of each line of a text, in order; empty for blank lines."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def hashes(*values: Column, names: list[str]) -> list[Column]:
    """128 bits of hash as two columns."""
    return [F.xxhash64(*values).alias(names[0]), F.xxhash64(F.lit(names[1]), *values).alias(names[1])]


class LineRuns:
    """In how many documents each line key stands, as levels of sorted runs."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS):
        self.min_documents = min_documents
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents."""
        keys = docs.select(F.explode(F.array_distinct(line_keys(F.coalesce("text", F.lit(""))))).alias("line"))
        new = (keys.where("line <> ''").select(*hashes(F.col("line"), names=KEY))
                   .groupBy(*KEY).agg(F.count("*").alias("documents")))
        for run in self.runs():
            new = new.join(run.where(F.col("documents") >= self.min_documents).hint("merge"), KEY, "left_anti")
        self._store(new, 0)

    def _store(self, counts: DataFrame, level: int) -> None:
        """Write a run; a full level is merged into a run of the next one."""
        parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        run = materialize(counts.repartition(parts, *KEY).sortWithinPartitions(*KEY))
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._store(merged(full), level + 1)

    def common(self) -> DataFrame:
        """``key, key2, documents`` of the lines that stand in enough documents."""
        return merged(self.runs()).where(F.col("documents") >= self.min_documents)


def merged(runs: list[DataFrame]) -> DataFrame:
    """One count for each key of several runs."""
    return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"))


def drop_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every text without the lines whose keys are in ``common``.

    Only hashes and places of lines are joined with the common keys. Keys that
    hold many places are few by definition: they are broadcast, so no task gets
    all places of a frequent line. The places found are then cut out of each text.
    """
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", *hashes(F.col("doc_id"), F.col("text"), names=["row", "row2"]))
    common = materialize(common)
    least = HOT_SHARE * (common.agg(F.sum("documents")).first()[0] or 0)
    hot = common.where(F.col("documents") > least).select(*KEY, F.lit(True).alias("hot"))
    rest = common.where(F.col("documents") <= least).select(*KEY, F.lit(True).alias("listed"))
    places = (marked.select("row", "row2", F.posexplode(line_keys(F.col("text"))).alias("place", "line")).where("line <> ''")
                    .select("row", "row2", "place", *hashes(F.col("line"), names=KEY)))
    # A place that is settled by now needs no partner, so it goes wherever its document's hash leads.
    looked = places.join(F.broadcast(hot), KEY, "left").withColumn("key", F.when(F.col("hot"), F.col("row")).otherwise(F.col("key")))
    found = (looked.join(rest, KEY, "left").where("hot or listed")
                   .groupBy("row", "row2").agg(F.collect_set("place").alias("dropped")))
    lines = F.split("text", "\n")
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.array_except(every, F.coalesce("dropped", F.array().cast("array<int>")))
    return (marked.join(found, ["row", "row2"], "left").select("doc_id", lines.alias("lines"), kept.alias("kept"))
                  .select("doc_id", F.array_join(F.transform("kept", lambda i: F.col("lines")[i]), "\n").alias("text"),
                          F.size("lines").cast("long").alias("n_lines"),
                          (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))


def drop_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that at least ten documents share from every document.

    The table's files are indexed in batches, as they would land one after the
    other; each file is read once for the index.
    """
    docs = read_table(spark, tables_dir, "documents")
    index = LineRuns()
    for batch in range(BATCHES):
        index.add(spread(docs.where(F.pmod(F.hash("_metadata.file_name"), F.lit(BATCHES)) == batch).select("text")))
    kept = drop_lines(spread(docs), index.common())
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""Tables that streams maintain, and the memory of seen records."""

from pathlib import Path

from pyspark.sql import functions as F

from tidelog.streaming.keyed_table import KeyedTable, SeenRecords

from .conftest import topic_rows


def totals(spark, folder):
    return KeyedTable(spark, str(folder), ["k"], [F.sum("n").alias("n")])


def changes(spark, *rows):
    return spark.createDataFrame(rows, "k string, n long")


def test_merging_replaces_the_row_of_a_key(spark, tmp_path):
    table = totals(spark, tmp_path)
    assert table.read() is None
    table.merge(changes(spark, ("a", 1), ("b", 2), ("a", 3), (None, 7)), 0)
    table.merge(changes(spark, ("a", 10)), 1)
    table.merge(changes(spark).limit(0), 2)
    assert {tuple(r) for r in table.read().collect()} == {("a", 14), ("b", 2), (None, 7)}
    assert {tuple(r) for r in table.read(before=1).collect()} == {("a", 4), ("b", 2), (None, 7)}


def test_a_replayed_batch_adds_nothing(spark, tmp_path):
    totals(spark, tmp_path).merge(changes(spark, ("a", 1)), 0)
    totals(spark, tmp_path).merge(changes(spark, ("a", 1)), 1)
    totals(spark, tmp_path).merge(changes(spark, ("a", 1)), 1)
    # An attempt that ended before its commit left other data behind.
    changes(spark, ("a", 99)).withColumn("_part", F.lit(0)).write.partitionBy("_part").parquet(f"{tmp_path}/version=2")
    totals(spark, tmp_path).merge(changes(spark, ("a", 1)), 2)
    assert [tuple(r) for r in totals(spark, tmp_path).read().collect()] == [("a", 3)]


def test_a_batch_writes_only_the_parts_it_changes(spark, tmp_path):
    table = totals(spark, tmp_path)
    table.merge(changes(spark, *[(f"k{i}", 1) for i in range(200)]), 0)
    for version in range(1, 9):
        table.merge(changes(spark, ("k5", 1)), version)
    parts = {int(p.name.split("=")[1]): len(list(p.glob("_part=*"))) for p in Path(tmp_path).glob("version=*")}
    assert parts[0] == int(spark.conf.get("spark.sql.shuffle.partitions")) and set(parts) == {0, 6, 7, 8}
    assert all(parts[v] == 1 for v in (6, 7, 8))
    assert table.read().count() == 200 and table.read().where("k = 'k5'").first()["n"] == 9


def test_seen_records_are_told_from_new_ones(spark, tmp_path):
    def load(*ids):
        return topic_rows(spark, [(None, f"{p}/{o}", p, o, 0) for p, o in ids])
    seen = SeenRecords(spark, str(tmp_path))
    batches = [[(0, 0), (0, 7), (0, 8), (0, 32_767), (0, 32_768), (1, 7)], [(0, 7), (0, 9), (0, 9), (1, 8), (0, 10 ** 12)],
               [(0, 0), (0, 1), (0, 9), (0, 10 ** 12), (1, 7), (1, 8), (2, 7)]]
    taken = set()
    for version, ids in enumerate(batches):
        new = seen.new(load(*ids), version)
        found = [(r.kafka_partition, r.kafka_offset) for r in new.collect()]
        assert sorted(found) == sorted(set(ids) - taken)
        seen.add(new, version)
        taken |= set(ids)


def test_memory_of_seen_records_takes_few_bits(spark, tmp_path):
    records = spark.range(1_000_000).select(F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"))
    SeenRecords(spark, str(tmp_path)).add(records, 0)
    size = sum(p.stat().st_size for p in Path(tmp_path).rglob("*.parquet"))
    assert 8 * size / 1_000_000 < 2


def test_records_move_once_to_be_told_from_seen_ones(spark, tmp_path):
    seen = SeenRecords(spark, str(tmp_path))
    batch = topic_rows(spark, [(None, "a", 0, 1, 0), (None, "a", 0, 1, 0), (None, "b", 0, 2, 0)])
    seen.add(batch, 0)
    plan = seen.new(batch, 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the records and the bitmaps

"""Batch logs: per-instance reads, empty batches, replayed batches."""

from fleetdoc.streaming import logs

SCHEMA = "instance_id long, wait_type string, v long"


def test_reads_only_the_asked_instances(spark, tmp_dir):
    # Made-up rows of three instances over two batches, then an empty batch.
    logs.append_batch(spark.createDataFrame([(1, "A", 1), (2, "A", 2)], SCHEMA), tmp_dir, 0)
    logs.append_batch(spark.createDataFrame([(2, "B", 3), (3, "A", 4)], SCHEMA), tmp_dir, 1)
    logs.append_batch(spark.createDataFrame([], SCHEMA), tmp_dir, 2)
    schema = spark.createDataFrame([], SCHEMA).schema
    every = logs.read_log(spark, tmp_dir, schema)
    assert sorted(tuple(r) for r in every.collect()) == [(1, "A", 1), (2, "A", 2), (2, "B", 3),
                                                         (3, "A", 4)]
    some = logs.read_log(spark, tmp_dir, schema, [2])
    assert sorted(tuple(r) for r in some.collect()) == [(2, "A", 2), (2, "B", 3)]
    assert all("instance_part=2" in p for p in logs.log_folders(spark, tmp_dir, [2]))
    assert logs.read_log(spark, tmp_dir, schema, [9]).isEmpty()


def test_replayed_batch_is_skipped_and_empty_log_keeps_its_shape(spark, tmp_dir):
    logs.append_batch(spark.createDataFrame([], SCHEMA), tmp_dir, 0)
    logs.append_batch(spark.createDataFrame([(1, "A", 1)], SCHEMA), tmp_dir, 0)
    assert logs.log_folders(spark, tmp_dir) == []
    assert logs.recorded_schema(spark, tmp_dir) == spark.createDataFrame([], SCHEMA).schema


def test_many_instances_share_few_files(spark, tmp_dir):
    rows = spark.range(2000, numPartitions=16).selectExpr("id AS instance_id", "'A' AS wait_type", "id AS v")
    logs.append_batch(rows, tmp_dir, 0)
    assert len(logs.log_folders(spark, tmp_dir)) == logs.PARTS
    stored = logs.read_log(spark, tmp_dir, rows.schema)
    assert len(stored.inputFiles()) <= 2 * logs.PARTS and stored.count() == 2000
    asked = logs.read_log(spark, tmp_dir, rows.schema, [5, 1999])
    assert sorted(r.v for r in asked.collect()) == [5, 1999]

"""Monitors over fleets of many instances. All rows are made up."""

from fleetdoc.streaming import logs, monitors
from test_activity import at, rows


def test_alerts_of_many_instances_leave_few_files(spark, tmp_dir):
    for day in (1, 2):
        counters = [dict(instance_id=i, database_id=5, file_id=1, captured_at=at(day), exported_at=at(day), sqlserver_start_time=at(0),
                         num_of_reads=0, num_of_bytes_read=0, io_stall_read_ms=0, num_of_writes=day, num_of_bytes_written=day,
                         io_stall_write_ms=1000 * day) for i in range(300)]
        rows(spark, "file_io_stats", counters).coalesce(1).write.parquet(f"{tmp_dir}/in/a{day}")
    out = f"{tmp_dir}/out"
    monitors.stream_latency_alerts(spark, f"{tmp_dir}/in/a*/*.parquet", rows(spark, "master_files", []), out).awaitTermination()
    alerts = monitors.latency_alerts_table(spark, out)
    assert sorted((r.instance_id, r.write_latency_ms) for r in alerts.collect()) == [(i, 1000) for i in range(300)]
    for log in ("raw", "alerts"):
        batches = len(logs.committed_attempts(spark, f"{out}/{log}"))
        assert batches == 2 and len(logs.log_folders(spark, f"{out}/{log}")) <= batches * logs.PARTS

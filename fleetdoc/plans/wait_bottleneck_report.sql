-- Non-benign wait rows with their diagnosis labels.
SELECT instance_id, captured_at, wait_type, wait_time_ms, signal_wait_time_ms, waiting_tasks_count,
  CASE WHEN wait_type = 'WRITELOG' THEN 'Log write delay'
       WHEN starts_with(wait_type, 'PAGEIOLATCH_') THEN 'Slow data-file reads'
       WHEN wait_type = 'CXPACKET' THEN 'Parallelism'
       WHEN wait_type = 'SOS_SCHEDULER_YIELD' THEN 'CPU pressure'
       WHEN wait_type = 'ASYNC_NETWORK_IO' THEN 'Network delay' END AS meaning,
  CASE WHEN wait_type = 'WRITELOG' OR starts_with(wait_type, 'PAGEIOLATCH_') THEN 'High'
       WHEN wait_type IN ('CXPACKET', 'SOS_SCHEDULER_YIELD', 'ASYNC_NETWORK_IO') THEN 'Medium' END AS impact,
  CASE WHEN wait_type = 'WRITELOG' THEN 'Disk I/O'
       WHEN starts_with(wait_type, 'PAGEIOLATCH_') THEN 'Storage latency'
       WHEN wait_type = 'CXPACKET' THEN 'CPU or memory, query tuning, degree of parallelism'
       WHEN wait_type = 'SOS_SCHEDULER_YIELD' THEN 'CPU or memory, too little CPU, execution plan'
       WHEN wait_type = 'ASYNC_NETWORK_IO' THEN 'Network latency, large results, client' END AS cause
FROM wait_stats
WHERE wait_type IS NOT NULL AND wait_type NOT IN ('BROKER_TASK_STOP','BROKER_TO_FLUSH','CLR_AUTO_EVENT','CLR_MANUAL_EVENT','CLR_SEMAPHORE','DISPATCHER_QUEUE_SEMAPHORE','FT_IFTS_SCHEDULER_IDLE_WAIT','LAZYWRITER_SLEEP','LOGMGR_QUEUE','REQUEST_FOR_DEADLOCK_SEARCH','RESOURCE_QUEUE','SLEEP_SYSTEMTASK','SLEEP_TASK','SQLTRACE_BUFFER_FLUSH','WAITFOR','XE_DISPATCHER_JOIN','XE_DISPATCHER_WAIT','XE_TIMER_EVENT')
ORDER BY instance_id, captured_at, wait_time_ms DESC NULLS LAST

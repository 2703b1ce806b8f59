SELECT log_shard, log_offset, line, status AS reason FROM ad_records WHERE status <> 'ok'

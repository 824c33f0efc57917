SELECT consumer_group, topic, partition_no, next_offset FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY consumer_group, topic, partition_no ORDER BY committed_at DESC, next_offset DESC
) = 1

WITH ordered AS (
  SELECT topic_partition, published_at,
         max(published_at) OVER (PARTITION BY topic_partition ORDER BY partition_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM feed_messages
)
SELECT topic_partition, count(*) AS messages,
       count(*) FILTER (WHERE published_at < earlier) AS late_messages,
       max(CASE WHEN published_at < earlier
                THEN (epoch_us(earlier) - epoch_us(published_at)) / 1e6 END) AS max_lag_seconds
FROM ordered
GROUP BY topic_partition

SELECT message_id, topic_partition, partition_offset, published_at, payload
FROM feed_messages

SELECT DISTINCT * EXCLUDE (msg_offset, msg_time) FROM ${rides_of_both_topics} WHERE tpep_pickup_datetime IS NOT NULL

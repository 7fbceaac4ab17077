SELECT msg_partition, msg_offset,
       * EXCLUDE (msg_partition, msg_offset, topic, msg_timestamp, timestamp_type,
                  msg_key, msg_value, raw_text)
FROM $parsed_messages

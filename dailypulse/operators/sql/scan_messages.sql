SELECT user_id, receiver_id, time, os, source, ingested_at FROM message_actions

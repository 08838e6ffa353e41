SELECT user_id, post_id, action, time, os, source, ingested_at FROM feed_actions

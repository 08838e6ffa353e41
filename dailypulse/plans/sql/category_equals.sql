SELECT * FROM feed_actions WHERE action = 'like'

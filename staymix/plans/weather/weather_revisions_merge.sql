SELECT key, value, timestamp,
       if(contenders = 1, if(revised, 'inserted', 'kept'), if(revised, 'updated', 'stale')) AS action
FROM revised_newest

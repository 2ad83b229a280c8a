-- Users pass the least key they have heard of to those who share an address, until nothing changes.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT partition_key AS user_key, nullif(payload['ip'], '') AS address
    FROM event_history
    WHERE event_type = 'user.activity' AND partition_key IS NOT NULL
), labels (user_key, group_key) USING KEY (user_key) AS (
    SELECT DISTINCT user_key, user_key FROM sightings
    UNION ALL
    SELECT other.user_key, min(labels.group_key)
    FROM labels
    JOIN sightings own ON own.user_key = labels.user_key
    JOIN sightings other ON other.address = own.address
    JOIN recurring.labels known ON known.user_key = other.user_key
    WHERE labels.group_key < known.group_key
    GROUP BY other.user_key
)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size FROM labels

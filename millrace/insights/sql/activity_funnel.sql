-- uses: history_events
WITH user_days AS (
    SELECT event_date,
        list(occurred_at) FILTER (event_type = 'user.activity' AND payload['action'] = 'login') AS logins,
        list(occurred_at) FILTER (event_type = 'user.activity' AND payload['action'] = 'search') AS searches,
        list(occurred_at) FILTER (event_type = 'user.activity' AND payload['action'] = 'view') AS views,
        list(occurred_at) FILTER (event_type = 'order.checkout') AS checkouts
    FROM history_events
    WHERE partition_key IS NOT NULL
    GROUP BY event_date, partition_key
), logged_in AS (SELECT *, list_min(logins) AS login_at FROM user_days WHERE logins IS NOT NULL),
searched AS (SELECT *, list_min([t FOR t IN searches IF t > login_at]) AS search_at FROM logged_in),
viewed AS (SELECT *, list_min([t FOR t IN views IF t > search_at]) AS view_at FROM searched)
SELECT event_date, count(login_at) AS login_users, count(search_at) AS search_users, count(view_at) AS view_users,
    count(*) FILTER (list_max(checkouts) > view_at) AS checkout_users
FROM viewed
GROUP BY event_date

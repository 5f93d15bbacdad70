-- uses: ga_events_backfill
WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_pseudo_id, user_id FROM ga_events_backfill WHERE user_pseudo_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT l.user_pseudo_id AS a, r.user_pseudo_id AS b FROM sign_ins l JOIN sign_ins r USING (user_id)
), reachable AS (
    SELECT user_pseudo_id AS origin, user_pseudo_id FROM sign_ins
    UNION
    SELECT origin, b FROM reachable JOIN neighbours ON a = user_pseudo_id AND b > origin
), members AS (
    SELECT user_pseudo_id, min(origin) AS identity_id FROM reachable GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, identity_id, browsers, accounts
FROM members JOIN (
    SELECT identity_id, count(DISTINCT user_pseudo_id) AS browsers, count(DISTINCT user_id) AS accounts
    FROM members JOIN sign_ins USING (user_pseudo_id)
    GROUP BY identity_id
) USING (identity_id)

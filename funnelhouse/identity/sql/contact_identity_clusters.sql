-- uses: keyed_contacts
WITH RECURSIVE both_ways AS (
    SELECT email_key AS a, phone_key AS b FROM keyed_contacts
    UNION
    SELECT phone_key, email_key FROM keyed_contacts
), sound_keys AS (
    SELECT a FROM both_ways WHERE a IS NOT NULL GROUP BY a HAVING count(b) <= 20
), links AS (
    SELECT * FROM both_ways WHERE b IN (FROM sound_keys)
), reachable AS (
    SELECT a AS contact_key, a AS reached FROM sound_keys
    UNION
    SELECT contact_key, b FROM reachable JOIN links ON a = reached
)
SELECT contact_key, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY contact_key

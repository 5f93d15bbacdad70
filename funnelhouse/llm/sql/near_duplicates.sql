-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           translate(string_agg(word, ' ') OVER ahead, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.n, other.n HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM document_words
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(reached) AS component_id, count(*) AS component_size
FROM reachable GROUP BY doc_id

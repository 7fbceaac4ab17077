WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                 lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a
    JOIN sized AS b ON b.shingle = a.shingle AND b.doc_id != a.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached AS r JOIN links AS l ON l.doc_id = r.other
)
SELECT doc_id,
       min(other) AS class_id,
       (SELECT count(*) FROM links AS l WHERE l.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id

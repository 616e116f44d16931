WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT shared.doc_id, other_id
    FROM (SELECT one.doc_id, other.doc_id AS other_id, count(*) AS size
          FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
          GROUP BY ALL) shared
    JOIN sizes one ON one.doc_id = shared.doc_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * size >= 80 * (one.n_shingles + other.n_shingles - size)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles,
       (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes

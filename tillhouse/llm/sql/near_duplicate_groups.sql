-- The groups of documents that share 80% of their four-word shingles, from all pairs that share any.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start + 1:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(greatest(len(words) - 3, 1))) AS start FROM split WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT ours.doc_id AS one, theirs.doc_id AS other, count(*) AS common
    FROM shingles ours JOIN shingles theirs USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes ours ON one = ours.doc_id JOIN sizes theirs ON other = theirs.doc_id
    WHERE 100 * common >= 80 * (ours.n_shingles + theirs.n_shingles - common)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles

WITH hashed AS (
    SELECT
        doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)

SELECT dataset_id, dimension_id, orphan.code, min(listed.code) AS listed_code, cells
FROM unlisted_codes AS orphan JOIN catalog_members AS listed USING (dataset_id, dimension_id)
WHERE regexp_replace(upper(trim(orphan.code, ' ')), '^0+(.)', '\1')
    = regexp_replace(upper(trim(listed.code, ' ')), '^0+(.)', '\1')
GROUP BY dataset_id, dimension_id, orphan.code, cells
HAVING count(DISTINCT listed.code) = 1

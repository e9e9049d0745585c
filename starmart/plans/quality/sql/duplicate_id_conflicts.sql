-- uses: register_records
SELECT table_name, id AS natural_id, count(*) AS records, min(ordem) AS kept_ordem,
       max(ordem) AS last_ordem, count(DISTINCT cells) AS versions
FROM register_records
WHERE id IS NOT NULL
GROUP BY ALL
HAVING records > 1

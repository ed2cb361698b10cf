-- with: orphans
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL

-- uses: work_versions
SELECT CAST(updated AS DATE) AS update_day, CAST(sum(lines) AS BIGINT) AS n_lines, count(*) AS n_versions,
       count(*) FILTER (earliest > updated + INTERVAL 24 HOUR) AS n_late
FROM (SELECT work_id, CAST(w.updated_date AS TIMESTAMP) AS updated, count(*) AS lines, min(delivered_at) AS earliest
      FROM work_versions WHERE w.updated_date IS NOT NULL GROUP BY ALL)
GROUP BY ALL

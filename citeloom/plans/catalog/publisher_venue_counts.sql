SELECT publisher, conference_id, journal_id, count(*) AS n_papers,
       CAST(sum(count(*)) OVER (PARTITION BY publisher) AS BIGINT) AS publisher_total
FROM papers
GROUP BY publisher, conference_id, journal_id

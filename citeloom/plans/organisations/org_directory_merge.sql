-- uses: org_match_candidates
WITH unmerged AS (
    SELECT aff_id AS lead_id, 1 AS n_sources, * FROM org_list_load
), chosen AS (
    SELECT t, p
    FROM org_match_candidates c JOIN unmerged t ON t.lead_id = target_id JOIN unmerged p ON p.lead_id = partner_id
    QUALIFY row_number() OVER (PARTITION BY c.directory_id ORDER BY round(score, 9) DESC, target_id, partner_id) = 1
)
/* include: merged_rows */

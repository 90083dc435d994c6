-- Employment by labor area and occupation; the suppression mark '**' becomes NULL.
SELECT area, area_title, area_type, occ_code, occ_title, o_group,
       CASE WHEN tot_emp = '**' THEN NULL ELSE TRY_CAST(trim(tot_emp) AS BIGINT) END AS tot_emp
FROM oes_employment

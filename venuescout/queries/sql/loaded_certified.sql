-- The certified businesses whose coordinates can be read, under their loaded column names.
SELECT CASE WHEN x.number IS NOT NULL AND y.number IS NOT NULL THEN {'x': x.number, 'y': y.number} END
        AS geometry,
    r.* REPLACE (y.number AS latitude, x.number AS longitude) RENAME (
        id6_digit_naics_code AS naics_code,
        types_of_construction_projects_performed AS construction_project_types,
        name_of_client_job_exp_1 AS client_job_exp_1, largest_value_of_contract AS largest_contract_value,
        percent_self_performed_job_exp_1 AS pct_self_performed_1, date_of_work_job_exp_1 AS date_of_work_1,
        description_of_work_job_exp_1 AS description_of_work_1,
        name_of_client_job_exp_2 AS client_job_exp_2, value_of_contract_job_exp_2 AS contract_value_2,
        percent_self_performed_job_exp_2 AS pct_self_performed_2, date_of_work_job_exp_2 AS date_of_work_2,
        description_of_work_job_exp_2 AS description_of_work_2,
        name_of_client_job_exp_3 AS client_job_exp_3, value_of_contract_job_exp_3 AS contract_value_3,
        percent_self_performed_job_exp_3 AS pct_self_performed_3, date_of_work_job_exp_3 AS date_of_work_3,
        description_of_work_job_exp_3 AS description_of_work_3,
        neighborhood_tabulation_area_nta_2020 AS nta_2020
    )
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_sbs) r
LEFT JOIN parsed_numbers x ON x.text = r.longitude AND NOT x.is_grouped
LEFT JOIN parsed_numbers y ON y.text = r.latitude AND NOT y.is_grouped
WHERE [x.text, y.text] IS NOT DISTINCT FROM [r.longitude, r.latitude]

-- uses: valid_procedures
WITH named AS (
    SELECT procedure_code, nullif(procedure_name, '') AS name FROM valid_procedures
), usual AS (
    SELECT procedure_code, name AS procedure_name FROM named WHERE name IS NOT NULL
    GROUP BY procedure_code, name
    QUALIFY 1 = row_number() OVER (PARTITION BY procedure_code ORDER BY count(*) DESC, name)
)
SELECT procedure_code, procedure_name, count(*) AS total_procedures,
    count(DISTINCT name) AS name_variants,
    count(*) FILTER (name = procedure_name) / count(*) AS name_share
FROM named LEFT JOIN usual USING (procedure_code)
GROUP BY procedure_code, procedure_name

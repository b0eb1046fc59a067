-- uses: valid_procedures
WITH lines AS (
    SELECT DISTINCT patient_id, procedure_date, procedure_code AS code FROM valid_procedures
    WHERE procedure_date IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS visits FROM lines
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS visits_both,
    a.visits AS visits_a, b.visits AS visits_b,
    count(*) * (SELECT count(DISTINCT (patient_id, procedure_date)) FROM lines)
        / (a.visits * b.visits) AS lift
FROM counted a JOIN counted b USING (patient_id, procedure_date)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.visits, b.visits HAVING count(*) >= 5

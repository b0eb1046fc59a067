-- uses: valid_claims
WITH aged AS (
    SELECT date_diff('month', claim_date, DATE '2024-06-30') AS age,
        greatest(date_diff('month', claim_date, delivery_date), 0) AS delay, claim_amount AS amount
    FROM valid_claims WHERE age >= 0
), followed AS (
    SELECT unnest(range(max(age - delay) + 1)) AS age FROM aged WHERE delay <= age
), observed AS (
    SELECT * FROM aged SEMI JOIN followed USING (age) WHERE delay <= age
), typical AS (
    SELECT sum(total * total) / sum(total)
    FROM (SELECT sum(amount) AS total FROM observed GROUP BY age)
), steps AS (
    SELECT step, 1 - sum(IF(delay = step, amount, 0))
        / greatest(sum(amount), 0.1 * (FROM typical)) AS known_before
    FROM observed JOIN followed every(step) ON step BETWEEN delay AND age GROUP BY step
), months AS (
    SELECT age, sum(IF(delay <= age, amount, 0)) AS arrived_amount,
        sum(IF(delay > age, amount, 0)) AS arrived_later
    FROM (FROM aged UNION ALL SELECT age, 0, 0 FROM followed) GROUP BY age
), completed AS (
    SELECT months.*, coalesce(product(known_before), 1) AS completion
    FROM months LEFT JOIN steps ON step > age GROUP BY ALL
), average AS (
    SELECT coalesce(sum(arrived_amount) / sum(completion), 0)
    FROM completed SEMI JOIN followed USING (age) WHERE arrived_amount > 0 AND completion > 0
)
SELECT strftime(DATE '2024-06-01' - to_months(age), '%Y-%m') AS month, arrived_amount, completion,
    IF(arrived_amount > 0 AND completion > 0, arrived_amount / completion, (FROM average))
        * (1 - completion) AS outstanding_amount,
    arrived_later
FROM completed

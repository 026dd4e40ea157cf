-- Squaring a covariance matrix over and over leaves the projector on its leading eigenvector.
-- That component is then taken out of the matrix, and the next one found in the same way.
-- uses: daily_changes
WITH RECURSIVE series AS (
    SELECT curve_id, tenor_ord, list(z ORDER BY obs_date) AS z
    FROM daily_changes JOIN tenors USING (tenor) GROUP BY ALL HAVING count(*) >= 4
), panels AS (
    SELECT curve_id, list(z ORDER BY tenor_ord) AS panel FROM series GROUP BY ALL
), powers AS (
    SELECT curve_id, 0 AS step,
           [[list_dot_product(a, b) / len(a) FOR b IN panel] FOR a IN panel] AS rest, rest AS power
    FROM panels
    UNION ALL
    SELECT curve_id, step + 1,
           if(step % 25 = 24, deflated, rest), if(step % 25 = 24, deflated, squared)
    FROM (
        SELECT *,
               [[list_dot_product(a, b) / size FOR b IN power] FOR a IN power] AS squared,
               [[rest[i][j] - eigenvalue * power[i][j] FOR j IN range(1, 10)]
                FOR i IN range(1, 10)] AS deflated
        FROM (SELECT *, list_dot_product(flatten(rest), flatten(power)) AS eigenvalue,
                     list_dot_product(flatten(power), flatten(power)) + 1e-300 AS size
              FROM powers WHERE step < 74))
)
SELECT curve_id, (step // 25 + 1)::INT AS pc,
       list_dot_product(flatten(rest), flatten(power)) AS eigenvalue,
       list_max([{'size': sqrt(power[i][i]), 'vector': power[i]}
                 FOR i IN range(1, 10) IF power[i][i] > 0]) AS longest
FROM powers
WHERE step % 25 = 24
QUALIFY min(eigenvalue) OVER (PARTITION BY curve_id) > 1e-9

-- The first day after each month of 2024.
SELECT (DATE '2024-01-01' + to_months(month))::DATE AS cutoff FROM range(1, 13) AS months(month)

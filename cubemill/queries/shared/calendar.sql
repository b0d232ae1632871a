-- Every monthly code with the first day of its month.
SELECT strftime(day, '%Y00%m%m') AS time_code, day::DATE AS period
FROM generate_series(TIMESTAMP '0001-01-01', TIMESTAMP '9999-12-01', INTERVAL 1 MONTH) AS days(day)

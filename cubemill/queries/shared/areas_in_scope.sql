-- The nation and the 47 capitals.
SELECT CASE number WHEN 0 THEN '00000' WHEN 40 THEN '40A02' ELSE printf('%02dA01', number) END
       AS area_code
FROM range(48) AS numbers(number)

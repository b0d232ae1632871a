-- Each delivered cell once.
SELECT DISTINCT * FROM delivered

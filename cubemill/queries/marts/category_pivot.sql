SELECT * FROM (SELECT * FROM index_rows SEMI JOIN major_groups USING (category_code))
PIVOT (max(value) FOR category_code IN (
    '0002' AS food, '0045' AS housing, '0054' AS utilities, '0060' AS household_goods,
    '0082' AS clothing, '0107' AS health, '0111' AS transport, '0118' AS education,
    '0122' AS recreation, '0145' AS miscellaneous))

SELECT DISTINCT * FROM basket_weights WHERE weight > 0

SELECT * FROM unlisted_codes

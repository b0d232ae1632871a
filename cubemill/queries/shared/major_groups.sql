SELECT unnest(['0002', '0045', '0054', '0060', '0082', '0107', '0111', '0118', '0122', '0145'])
       AS category_code

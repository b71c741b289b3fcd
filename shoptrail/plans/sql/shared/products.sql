SELECT product_id, product_name,
    CASE WHEN json_valid(extend_info) THEN extend_info ->> '$.product_status' END AS status
FROM product_info

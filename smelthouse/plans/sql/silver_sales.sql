-- The cleaned order lines, with any further columns of the source. The price is divided in whole
-- ten-thousandths, so that no floating point is involved.
WITH parsed AS (
    SELECT *,
           sls_quantity * abs(sls_price::BIGINT) AS implied,
           sign(sls_sales) * sign(sls_quantity)
               * ((abs(sls_sales::BIGINT) * 20000 // nullif(abs(sls_quantity::BIGINT), 0) + 1) // 2) AS per_unit,
           [if(n BETWEEN 10000000 AND 99999999, try(make_date(n // 10000, n // 100 % 100, n % 100)), NULL)
            FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS dates
    FROM crm_sales_details
)
SELECT * EXCLUDE (implied, per_unit, dates) REPLACE (
    dates[1] AS sls_order_dt, dates[2] AS sls_ship_dt, dates[3] AS sls_due_dt,
    if(implied IS NULL AND sls_sales > 0, sls_sales, implied) AS sls_sales,
    (if(sls_price > 0, sls_price::BIGINT * 10000, per_unit) * 0.0001)::DECIMAL(18, 4) AS sls_price
)
FROM parsed

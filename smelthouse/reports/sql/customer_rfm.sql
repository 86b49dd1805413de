-- Recency, frequency and spending of each buying customer, and their scores.
-- uses: order_lines
WITH measures AS (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_date) AS frequency, coalesce(sum(sales_amount), 0)::BIGINT AS monetary
    FROM order_lines SEMI JOIN crm_cust_info ON cst_id = customer_id
    WHERE order_date < DATE '2026-01-01'
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM measures

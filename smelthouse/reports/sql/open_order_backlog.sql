-- The open lines of every day from 2021 to 2025.
-- uses: order_lines
WITH calendar AS (SELECT DATE '2021-01-01' + n::INTEGER AS backlog_date FROM range(1826) AS t(n))
SELECT backlog_date, count(order_date) AS open_lines, coalesce(sum(sales_amount), 0)::BIGINT AS open_amount,
       count(*) FILTER (due_date < backlog_date) AS overdue_lines
FROM calendar LEFT JOIN order_lines ON order_date <= backlog_date AND backlog_date < shipping_date
GROUP BY backlog_date

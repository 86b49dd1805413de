-- The cleaned order lines under the names of gold.
-- uses: silver_sales
SELECT * FROM silver_sales AS named(order_number, product_number, customer_id, order_date, shipping_date,
                                    due_date, sales_amount, quantity, price)

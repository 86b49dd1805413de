-- Customers with nearly the same name, by comparing all pairs of a birth date and country. DuckDB's own edit
-- distance counts bytes, so the test is spelled out: the names are equal once one position is cut out.
-- uses: dim_customers
WITH people AS (
    SELECT customer_id, birth_date, country, lower(first_name || ' ' || last_name) AS name
    FROM dim_customers
    WHERE first_name <> '' AND last_name <> '' AND country <> 'n/a'
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, if(a.name = b.name, 0, 1) AS name_distance
FROM people AS a JOIN people AS b USING (birth_date, country)
WHERE a.customer_id < b.customer_id
  AND list_bool_or([
      a.name[:i] = b.name[:i]
          AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]) OR a.name[i + 1:] = b.name[i + 2:])
      FOR i IN range(if(abs(length(a.name) - length(b.name)) > 1, 0, length(a.name) + 1))
  ])

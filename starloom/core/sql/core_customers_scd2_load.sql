-- Unstated: customer_surr_id
WITH snapshot AS (
    SELECT * FROM ${core.customer_states}
    WHERE customer_label <> 'N/A'
    QUALIFY row_number() OVER (
        PARTITION BY customer_label ORDER BY full_date DESC, online_sales_key DESC
    ) = 1
), compared AS (
    SELECT c.*, c.is_active = 'Y' AND s.customer_label IS NOT NULL AND s.state <> (
               coalesce(customer_name, ''), coalesce(birth_date, DATE '1900-01-01'),
               coalesce(gender, ''), coalesce(education, ''), coalesce(occupation, ''),
               coalesce(yearly_income, 0), coalesce(total_children, -1),
               coalesce(number_children_at_home, -1), coalesce(house_owner_flag, ''),
               coalesce(number_cars_owned, -1)
           ) AS closes
    FROM core_customers c LEFT JOIN snapshot s USING (customer_label)
), stored AS (
    SELECT customer_surr_id AS old_id, customer_label, customer_name, birth_date, gender, education,
           occupation, yearly_income, total_children, number_children_at_home, house_owner_flag,
           number_cars_owned, start_dt, if(closes, DATE '2025-01-14', end_dt) AS end_dt,
           if(closes, 'N', is_active) AS is_active
    FROM compared
)
SELECT * FROM stored
UNION ALL
SELECT 0, customer_label, attributes.*, DATE '2025-01-15', DATE '9999-12-31', 'Y'
FROM snapshot
WHERE customer_label NOT IN (SELECT customer_label FROM stored WHERE is_active = 'Y')

-- Unstated: customer_surr_id
WITH source AS (
    SELECT DISTINCT ON (customer_label)
           customer_surr_id AS customer_3nf_id, customer_label,
           coalesce(customer_name, 'n.a.') AS customer_name, birth_date,
           coalesce(gender, 'n.a.') AS gender, coalesce(education, 'n.a.') AS education,
           coalesce(occupation, 'n.a.') AS occupation, yearly_income, total_children,
           number_children_at_home, coalesce(house_owner_flag, 'n.a.') AS house_owner_flag,
           number_cars_owned, start_dt, end_dt, is_active
    FROM core_customers
    WHERE is_active = 'Y' AND customer_surr_id <> -1
    ORDER BY start_dt DESC, customer_surr_id DESC
), closing AS (
    SELECT d.customer_surr_id, s.start_dt AS closed_on
    FROM dim_customers d JOIN source s USING (customer_label)
    WHERE d.is_active = 'Y' AND d.customer_surr_id <> -1 AND (
        (d.customer_3nf_id, d.customer_name, d.gender, d.education, d.occupation)
            <> (s.customer_3nf_id, s.customer_name, s.gender, s.education, s.occupation)
        OR d.house_owner_flag <> s.house_owner_flag
        OR ifnull(d.birth_date, '1900-01-01') <> ifnull(s.birth_date, '1900-01-01')
        OR [ifnull(n, -1) FOR n IN
                [d.yearly_income, d.total_children, d.number_children_at_home, d.number_cars_owned]]
           <> [ifnull(n, -1) FOR n IN
                [s.yearly_income, s.total_children, s.number_children_at_home, s.number_cars_owned]]
    )
), stored AS (
    SELECT d.* EXCLUDE (insert_dt, update_dt, source_system, source_entity, source_id)
               REPLACE (coalesce(closed_on, end_dt) AS end_dt,
                        if(closed_on IS NULL, is_active, 'N') AS is_active)
    FROM dim_customers d LEFT JOIN closing USING (customer_surr_id)
)
SELECT * RENAME (customer_surr_id AS old_id) FROM stored
UNION ALL
SELECT 0, * FROM source
WHERE customer_label NOT IN (
    SELECT customer_label FROM stored WHERE is_active = 'Y' AND customer_surr_id <> -1
)

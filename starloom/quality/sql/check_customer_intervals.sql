WITH upright AS (
    SELECT customer_surr_id, max(end_dt) OVER (
               PARTITION BY customer_label ORDER BY start_dt, customer_surr_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS covered
    FROM core_customers WHERE start_dt <= end_dt
), versions AS (
    SELECT *, count(*) FILTER (is_active = 'Y') OVER (PARTITION BY customer_label) AS active
    FROM core_customers LEFT JOIN upright USING (customer_surr_id)
), tested AS (
    SELECT customer_surr_id, unnest([
               if(is_active NOT IN ('Y', 'N'), 'bad_flag', NULL),
               if(end_dt < start_dt, 'inverted', NULL),
               if((is_active = 'Y') <> (end_dt = DATE '9999-12-31'), 'flag_mismatch', NULL),
               if(is_active = 'Y' AND active > 1, 'several_active', NULL),
               if(start_dt <= covered, 'overlap', NULL),
               if(start_dt > covered + 1, 'gap', NULL)
           ]) AS problem, customer_label, start_dt, end_dt
    FROM versions
)
SELECT * FROM tested WHERE problem IS NOT NULL

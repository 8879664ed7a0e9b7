-- Unstated: target_surr_id
SELECT concat_ws('|', 'TGT', target_date, target) AS source_id, target_date AS full_date,
       if(target_date = DATE '1900-01-01', 'n.a.', 'Q' || quarter(target_date)) AS quarter,
       target AS target_amount,
       if(min(ta_insert_dt) < TIMESTAMP '2023-01-01',
          TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-15') AS insert_dt
FROM staged_reseller
WHERE target_date IS NOT NULL AND target IS NOT NULL
GROUP BY target_date, target

-- Unstated: target_surr_id
SELECT DISTINCT target_date, target, concat_ws('|', 'TGT', target_date, target) AS source_id
FROM staged_reseller
WHERE target_date IS NOT NULL AND target IS NOT NULL

SELECT DISTINCT line.*, delivery_dt
FROM ${staging.unstaged_reseller_rows}
WHERE NOT refused
QUALIFY delivery_dt = min(delivery_dt) OVER (PARTITION BY key)

SELECT DISTINCT line.*, delivery_dt
FROM ${staging.unstaged_reseller_rows}
QUALIFY delivery_dt = min(delivery_dt) OVER (PARTITION BY key)

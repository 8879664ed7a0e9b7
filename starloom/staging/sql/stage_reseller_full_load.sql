SELECT DISTINCT line.* FROM ${staging.accepted_reseller_rows} WHERE NOT refused

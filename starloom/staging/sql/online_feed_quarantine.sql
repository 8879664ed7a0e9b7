SELECT delivery_dt, onlinesaleskey, salesordernumber,
       if(keyless, 'keyless', 'unreadable') AS reason,
       if(keyless, NULL, flaw.name) AS field_name, if(keyless, NULL, flaw.raw) AS raw_value
FROM ${staging.judged_online_rows}
WHERE keyless OR flaw IS NOT NULL

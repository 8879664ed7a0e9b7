SELECT replace(source_id, 'RESELLER', 'AW') AS reseller_nk, reseller_name, reseller_business_type,
       upper(replace(concat_ws('|', country, state, city, 'City'), 'ß', 'SS')) AS geography_nk
FROM ${core.core_resellers_load}

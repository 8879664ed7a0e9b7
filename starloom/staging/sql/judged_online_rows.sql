-- Each online row with its typed fields, whether it is keyless, and its first unreadable field.
WITH converted AS (
    SELECT *, {
        key: try_cast(onlinesaleskey AS BIGINT),
        amount: try_cast(salesamount AS DECIMAL(19, 4)),
        sold: try_cast(fulldatelabel AS DATE),
        born: try_cast(birthdate AS DATE),
        store: try_cast(entitykey AS BIGINT),
        weight: try_cast(weight AS DECIMAL(18, 4)),
        cost: try_cast(unitcost AS DECIMAL(19, 4)),
        price: try_cast(unitprice AS DECIMAL(19, 4)),
        income: try_cast(yearlyincome AS DECIMAL(19, 4)),
        children: try_cast(totalchildren AS SMALLINT),
        at_home: try_cast(numberchildrenathome AS SMALLINT),
        cars: try_cast(numbercarsowned AS SMALLINT),
        since: try_cast(datefirstpurchase AS DATE)
    } AS v
    FROM online_feed
)
SELECT converted.*,
       coalesce(onlinesaleskey, '') = '' AS keyless,
       list_filter([
           ('onlinesaleskey', onlinesaleskey, whole, v.key IS NULL),
           ('salesamount', salesamount, fraction, v.amount IS NULL),
           ('fulldatelabel', fulldatelabel, day, v.sold IS NULL),
           ('birthdate', birthdate, day, v.born IS NULL),
           ('entitykey', entitykey, whole, v.store IS NULL),
           ('weight', weight, fraction, v.weight IS NULL),
           ('unitcost', unitcost, fraction, v.cost IS NULL),
           ('unitprice', unitprice, fraction, v.price IS NULL),
           ('yearlyincome', yearlyincome, fraction, v.income IS NULL),
           ('totalchildren', totalchildren, whole, v.children IS NULL),
           ('numberchildrenathome', numberchildrenathome, whole, v.at_home IS NULL),
           ('numbercarsowned', numbercarsowned, whole, v.cars IS NULL),
           ('datefirstpurchase', datefirstpurchase, day, v.since IS NULL)
       ]::STRUCT(name TEXT, raw TEXT, form TEXT, failed BOOLEAN)[],
       lambda f: f.raw <> '' AND (f.failed OR NOT regexp_full_match(f.raw, f.form)))[1] AS flaw
FROM converted, ${staging.field_forms}

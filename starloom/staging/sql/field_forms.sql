-- The written forms of numbers and dates.
SELECT ' *[+-]?[0-9]+ *' AS whole,
       ' *[+-]?[0-9]+(\.[0-9]+)? *' AS fraction,
       ' *[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2} *' AS day

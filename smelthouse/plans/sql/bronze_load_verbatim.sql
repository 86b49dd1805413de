-- The exported person files with carriage returns, empty text and blank lines kept.
WITH fields AS (
    SELECT string_split(line_text, ',') AS field, trim(field[2], ' ') AS day_text
    FROM export_lines
    WHERE source_name = 'erp_cust_az12' AND line_no > 1
)
SELECT nullif(field[1], '\N') AS cid,
       if(day_text SIMILAR TO '\d{4}-\d\d-\d\d' AND day_text >= '0001', try_cast(day_text AS DATE), NULL) AS bdate,
       nullif(field[3], '\N') AS gen,
       coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a')
           AS gen_label
FROM fields

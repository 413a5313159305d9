-- Rate rows that convert nothing or ambiguously.
WITH parsed AS (
    SELECT currency_code, exchange_rate, CASE WHEN regexp_full_match(regexp_replace(exchange_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(exchange_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate,
        count(*) OVER (PARTITION BY currency_code) AS n_code
    FROM usd_rates
)
SELECT currency_code, exchange_rate, 'no rate' AS problem FROM parsed WHERE rate IS NULL
UNION ALL SELECT currency_code, exchange_rate, 'zero rate' FROM parsed WHERE rate = 0
UNION ALL SELECT currency_code, exchange_rate, 'duplicate code' FROM parsed WHERE n_code > 1
UNION ALL SELECT currency_code, exchange_rate, 'bad code' FROM parsed
    WHERE NOT coalesce(regexp_full_match(currency_code, '[A-Z]{3}'), false)

WITH figures AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (amount < 0) AS negative_amounts,
        count(*) FILTER (amount = 0) AS zero_amounts,
        min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT [supplier]) AS unique_suppliers,
        count(*) FILTER (description IS NULL) AS description_null,
        count(*) FILTER (description = '') AS description_empty,
        count(*) FILTER (length(description) < 10) AS description_short,
        count(*) FILTER (length(description) >= 10) AS long_enough,
        list(amount::DOUBLE ORDER BY amount) AS sorted, sum(amount) AS net
    FROM payments
)
SELECT * EXCLUDE (long_enough, sorted, net),
    total_rows - description_null - description_empty - description_short AS description_useful,
    description_useful / nullif(total_rows, 0) * 100 AS useful_pct,
    long_enough AS useful_corrected, sorted[1] AS amount_min,
    sorted[floor((total_rows - 1) * 0.25 + 1.5)::BIGINT] AS amount_q25,
    list_median(sorted) AS amount_median,
    sorted[floor((total_rows - 1) * 0.75 + 1.5)::BIGINT] AS amount_q75,
    sorted[floor((total_rows - 1) * 0.95 + 1.5)::BIGINT] AS amount_q95,
    sorted[-1] AS amount_max, net::DOUBLE AS amount_total
FROM figures

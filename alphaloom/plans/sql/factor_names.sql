WITH named AS (
    SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS factor
    FROM factor_list WHERE line_no > 1
),
firsts AS (
    SELECT factor, min(line_no) AS first_line FROM named WHERE length(factor) > 0 GROUP BY factor
)
SELECT factor, CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS position FROM firsts

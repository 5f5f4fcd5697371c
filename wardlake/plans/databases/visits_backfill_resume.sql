WITH slices AS (
    SELECT DATE '2025-12-22' + 5 * number::INT AS slice_start, least(slice_start + 4, DATE '2026-02-10') AS slice_end,
           CASE WHEN number < 4 THEN 1 ELSE 2 END AS finished_in_run
    FROM range(11) AS numbers(number)
)
SELECT slice_start, slice_end, finished_in_run, count(row_id) AS row_count, count(DISTINCT row_id) AS distinct_rows
FROM slices LEFT JOIN visit_records ON created_at::DATE BETWEEN slice_start AND slice_end
GROUP BY ALL

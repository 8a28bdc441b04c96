-- The control figures of the table `mart`.
SELECT
    (SELECT count(*) FROM mart) AS row_count,
    (SELECT array_to_string(json_keys(to_json(c)), ',') FROM (SELECT count(COLUMNS(*)) FROM mart) AS c)
        AS column_names,
    (SELECT count(DISTINCT #1) FROM mart) AS distinct_keys,
    (SELECT list_sum([*COLUMNS(*)])::BIGINT FROM (SELECT count(*) - count(COLUMNS(*)) FROM mart)) AS null_cells

-- The training values of each text feature, ranked, with their one-hot blocks.
SELECT *, list_transform(range(value_count - 1), lambda slot: (slot = value_index)::DOUBLE) AS block
FROM (
    SELECT
        feature,
        value,
        count(*) AS row_count,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1)::INT AS value_index,
        count(*) OVER (PARTITION BY feature) AS value_count
    FROM text_cells
    WHERE source = 'labeled' AND scorable
    GROUP BY feature, value
)

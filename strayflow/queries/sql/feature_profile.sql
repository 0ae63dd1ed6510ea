WITH profile AS (
    SELECT
        feature,
        count(source) - count(value) AS null_count,
        count(*) FILTER (NOT isfinite(value)) AS nonfinite_count,
        count(finite) AS value_count,
        min(finite) AS min_value,
        max(finite) AS max_value,
        avg(finite) AS mean_value,
        var_pop(finite) AS variance
    FROM feature_list
    LEFT JOIN (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM numeric_cells WHERE source = 'labeled'
    ) USING (feature)
    WHERE kind <> 'string'
    GROUP BY feature
)
SELECT *, coalesce(variance / nullif(sum(variance) OVER (), 0), 0) AS variance_share FROM profile

WITH terms AS (
    SELECT unnest(terms, recursive := true)
    FROM saved_models
    WHERE model_version = (SELECT max(model_version) FROM saved_models)
)
SELECT
    feature,
    abs(coefficient) AS importance,
    coefficient AS signed_coefficient,
    (row_number() OVER (ORDER BY importance DESC, feature))::INTEGER AS rank,
    rank <= 10 AS in_top_ten
FROM terms

-- What each of `models` predicts from the table `feature_values`, clipped to the index's range.
WITH RECURSIVE inputs AS (
    SELECT series, datetime, model_id, list((value - mean) / scale ORDER BY place) AS z
    FROM feature_values
    JOIN (SELECT model_id, len(feature_cols) AS width, generate_subscripts(feature_cols, 1) AS place,
                 unnest(feature_cols) AS name, unnest(feature_mean) AS mean,
                 unnest(feature_scale) AS scale
          FROM models) USING (name)
    GROUP BY series, datetime, model_id, width HAVING count(*) = width
),
units AS (
    SELECT model_id, depth, is_last, unit, layer.bias[unit] AS bias,
           [weights[unit] FOR weights IN layer.weights] AS weights
    FROM (SELECT model_id, generate_subscripts(layers, 1) AS depth, unnest(layers) AS layer,
                 generate_subscripts(layers, 1) = len(layers) AS is_last FROM models),
         generate_series(1, len(layer.bias)) numbers(unit)
),
network AS (
    SELECT *, 0 AS depth, false AS is_last FROM inputs
    UNION ALL
    SELECT series, datetime, units.model_id,
           list(greatest(bias + list_dot_product(z, weights), if(units.is_last, NULL, 0)) ORDER BY unit),
           units.depth, units.is_last
    FROM network JOIN units ON units.model_id = network.model_id AND units.depth = network.depth + 1
    GROUP BY ALL
),
hinges AS (
    SELECT model_id, number, term.coef, feature_cols, unnest(term.hinges) AS hinge
    FROM (SELECT model_id, feature_cols, generate_subscripts(terms, 1) AS number, unnest(terms) AS term
          FROM models)
),
summands AS (
    SELECT series, datetime, model_id, 0::DOUBLE AS summand FROM inputs
    UNION ALL
    SELECT series, datetime, model_id, z[1] FROM network WHERE is_last
    UNION ALL
    SELECT series, datetime, model_id,
           coef * product(greatest(0, hinge.sign * (z[place] - hinge.knot)))
    FROM inputs
    JOIN (SELECT *, list_position(feature_cols, hinge.feature) AS place FROM hinges) USING (model_id)
    GROUP BY series, datetime, model_id, number, coef
    UNION ALL
    SELECT series, datetime, model_id, dual * exp(-gamma * list_distance(z, centre) ** 2)
    FROM inputs
    JOIN (SELECT model_id, gamma, unnest(support_vectors) AS centre, unnest(dual_coef) AS dual
          FROM models) USING (model_id)
)
SELECT series, datetime, horizon, model_name, least(greatest(intercept + sum(summand), 0), 500) AS y_pred
FROM summands JOIN models USING (model_id)
GROUP BY series, datetime, horizon, model_name, intercept

WITH mf AS ({{_model_frame_full}}),
rates AS (SELECT route_category, avg(success) AS pred FROM mf GROUP BY route_category)
SELECT mf.*, rates.pred FROM mf LEFT JOIN rates ON mf.route_category = rates.route_category

WITH g AS (
  SELECT CoverageScheme,
    count_if(route_category = 'Other') AS Other, count_if(route_category = 'Short') AS Short,
    count_if(route_category = 'Vertical') AS Vertical, count_if(route_category = 'Crossing') AS Crossing,
    count_if(route_category = 'Interior') AS Interior, count_if(route_category = 'Screen') AS Screen,
    count_if(route_category = 'Double Move') AS Double_Move
  FROM ({{_model_frame_full}}) GROUP BY CoverageScheme)
SELECT *, Other + Short + Vertical + Crossing + Interior + Screen + Double_Move AS total FROM g

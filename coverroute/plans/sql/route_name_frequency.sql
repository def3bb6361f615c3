SELECT Route, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
  {{route_case:DoubleMove}} AS route_category,
  coalesce(Route IN ({{taxonomy_list}}), false) AS in_taxonomy
FROM skill_position_players GROUP BY Route

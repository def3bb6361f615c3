{{_route_combinations}}

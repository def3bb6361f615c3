{{_clean_routes}}

{{_current_plays}}

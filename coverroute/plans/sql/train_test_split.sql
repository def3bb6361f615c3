SELECT GameID, EventID, PlayerId,
  CAST(('0x' || substr(md5('2021:' || CAST(GameID AS VARCHAR) || ':' || CAST(EventID AS VARCHAR)), 1, 8)) AS UBIGINT)
    / 4294967296.0 < 0.7 AS is_train
FROM ({{_model_frame_full}})

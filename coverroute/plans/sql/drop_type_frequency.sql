SELECT DropType, count(*) AS rows FROM ({{_model_frame_full}}) WHERE DropType IS NOT NULL GROUP BY DropType

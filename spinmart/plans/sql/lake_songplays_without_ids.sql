SELECT * EXCLUDE (year, month) FROM {{lake_songplays_by_month_without_ids}}

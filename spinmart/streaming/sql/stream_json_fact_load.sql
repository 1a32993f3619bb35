SELECT * FROM {{hourly_job}}

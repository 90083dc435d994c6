-- US records of accepted layout 3-5 daily files: the batch a file date is reviewed on.
SELECT * FROM {{_daily_records}} WHERE layout >= 3 AND country = 'US'

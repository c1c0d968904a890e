page_rows AS (SELECT * FROM page_time_table),
user_rows AS (SELECT * FROM user_time_table)

-- The distinct requests per day of publishing.
-- uses: valid_messages
SELECT DISTINCT ocid, request_date, data_nm, (timezone('UTC', published_at) + INTERVAL 9 HOUR)::DATE AS publish_day
FROM valid_messages

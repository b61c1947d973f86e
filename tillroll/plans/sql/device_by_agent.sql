-- Every distinct user agent with its extracted device and receipt count.
SELECT consumer_user_agent,
       regexp_replace(regexp_replace(consumer_user_agent, 'Fetch.*\(', '', 's'), ';.*', '', 's') AS device,
       count(*) AS receipts
FROM receipts GROUP BY 1

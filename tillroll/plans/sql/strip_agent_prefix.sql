-- Each distinct agent with the text from Fetch through the last '(' removed.
SELECT DISTINCT consumer_user_agent, regexp_replace(consumer_user_agent, 'Fetch.*\(', '', 's') AS stripped
FROM receipts

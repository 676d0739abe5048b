SELECT lower(trim(email)) AS email_key, list_sort(list(user_id)) AS user_ids, count(DISTINCT email)::BIGINT AS emails
FROM app_user
GROUP BY lower(trim(email))
HAVING count(DISTINCT email) >= 2

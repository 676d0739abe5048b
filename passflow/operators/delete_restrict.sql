WITH c AS (SELECT DISTINCT user_id FROM app_user WHERE NOT is_active),
f AS (
  SELECT c.user_id,
         c.user_id IN (SELECT initiator_id FROM pass_request WHERE initiator_id IS NOT NULL) AS in_request,
         c.user_id IN (SELECT changed_by_user_id FROM request_status_history WHERE changed_by_user_id IS NOT NULL) AS in_history
  FROM c
)
SELECT user_id, NOT in_request AND NOT in_history AS deleted,
       CASE WHEN in_request AND in_history THEN 'pass_request,request_status_history'
            WHEN in_request THEN 'pass_request'
            WHEN in_history THEN 'request_status_history' END AS blocked_by
FROM f

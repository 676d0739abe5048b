SELECT h.history_id, h.request_id, h.changed_by_user_id, u.role_id AS actor_role_id, h.from_status_id, h.to_status_id
FROM request_status_history h JOIN app_user u ON u.user_id = h.changed_by_user_id
WHERE EXISTS (SELECT 1 FROM transition_rule t
              WHERE t.from_status_id IS NOT DISTINCT FROM h.from_status_id AND t.to_status_id = h.to_status_id)
  AND NOT EXISTS (SELECT 1 FROM transition_rule t
                  WHERE t.from_status_id IS NOT DISTINCT FROM h.from_status_id AND t.to_status_id = h.to_status_id
                    AND t.role_id IS NOT DISTINCT FROM u.role_id)

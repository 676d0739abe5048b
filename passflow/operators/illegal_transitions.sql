SELECT h.history_id, h.request_id, h.from_status_id, h.to_status_id
FROM request_status_history h
WHERE NOT EXISTS (SELECT 1 FROM transition_rule t
                  WHERE t.from_status_id IS NOT DISTINCT FROM h.from_status_id AND t.to_status_id = h.to_status_id)

SELECT DISTINCT request_id, call_no, headers,
       len(list_filter(headers, lambda h: lower(h.header_name) = 'authorization'))::INT
           AS redacted_count
FROM masked_requests

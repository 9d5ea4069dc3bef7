-- Every landed row with its credentials masked.
SELECT request_id, call_no,
       list_transform(coalesce(headers, []), lambda h:
           if(lower(h.header_name) = 'authorization',
              {header_name: h.header_name,
               header_value: if(h.header_value LIKE 'Bearer %', 'Bearer ', '') || '***REDACTED***'},
              h)) AS headers
FROM api_responses

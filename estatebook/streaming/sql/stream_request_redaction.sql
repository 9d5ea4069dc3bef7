SELECT request_id, call_no, header_no, header.header_name, header.header_value
FROM (SELECT *, unnest(headers) AS header, (generate_subscripts(headers, 1) - 1)::INT AS header_no
      FROM masked_requests)

-- Each call once, with the JSON object that it returned as its document.
SELECT *,
       CASE WHEN ok AND try(json_type(body)) = 'OBJECT' THEN body END::JSON AS document
FROM (SELECT DISTINCT * FROM api_responses)

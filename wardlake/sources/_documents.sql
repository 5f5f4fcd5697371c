SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END::JSON AS doc FROM api_responses

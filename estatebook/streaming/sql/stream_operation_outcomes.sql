SELECT request_id, outcome, last_status, polls FROM operation_outcomes

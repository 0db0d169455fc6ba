SELECT response_id, report, verdict, if(verdict = 'ok', len(elements), 0) AS row_count
FROM ${parsed_responses}

SELECT * EXCLUDE (elements), unnest(elements) AS e, generate_subscripts(elements, 1)::INT AS position
FROM ${parsed_responses}
WHERE verdict = 'ok'

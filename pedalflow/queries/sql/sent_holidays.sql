-- The elements of the usable holiday responses, with the response's recency among those for its year and country.
WITH usable AS (
    SELECT
        *,
        rank() OVER (PARTITION BY request_year, country_code ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body FROM holiday_responses)
    WHERE http_status = 200
        AND json_type(body) = 'ARRAY'
        AND len(list_filter(json_type(body, '$[*]'), lambda kind: kind != 'OBJECT')) = 0
)
SELECT * EXCLUDE (entry), entry ->> 'date' AS holiday_date, entry ->> 'name' AS holiday_name
FROM (
    SELECT
        response_id, unnest(range(json_array_length(body)::BIGINT))::INTEGER AS entry_no,
        request_year, country_code, recency, unnest(body -> '$[*]') AS entry
    FROM usable
)

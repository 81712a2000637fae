SELECT make_timestamp(epoch_us(answered_at))::DATE AS answered_on, count(*) AS calls,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (fault = 'no_answer') AS no_answer, count(*) FILTER (fault = 'http_error') AS http_error,
    count(*) FILTER (fault = 'bad_body') AS bad_body, count(*) FILTER (fault = 'no_digest') AS no_digest,
    count(*) FILTER (fault = 'bad_time') AS bad_time, count(*) FILTER (fault IS NULL) / count(*) AS usable_share
FROM response
GROUP BY answered_on

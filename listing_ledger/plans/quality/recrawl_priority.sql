-- uses: typed_entries, app_facts
WITH rated AS (
    SELECT app_name, developer, (SELECT max(visited_on) FROM app_facts) - visited_on AS age,
        count(DISTINCT day) FILTER (day > visited_on - 365 AND day <= visited_on) / 365 AS rate
    FROM app_facts JOIN typed_entries USING (app_name)
    WHERE developer IS NOT NULL
    GROUP BY app_name, developer, visited_on
)
SELECT developer, count(*) AS apps, max(age)::INTEGER AS oldest_age, sum(rate * age) AS expected_changes
FROM rated
GROUP BY ALL

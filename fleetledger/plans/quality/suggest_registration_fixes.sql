-- Texts are compared as lists of code points: at distance 1, removing one from either or both makes them equal.
WITH spelled AS (
    SELECT text, regexp_extract_all(
               translate(text, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^ -]') AS letters
    FROM (SELECT aircraftregistration AS text FROM postflight_reports
          UNION SELECT aircraft_reg_code FROM aircraft_lookup)
), shortened AS (
    SELECT text, coalesce(array_to_string(letters, ''), '') AS word,
           [coalesce(array_to_string(letters[:i] || letters[i + 2:], ''), '') FOR i IN range(len(letters))] AS less_one
    FROM spelled
), unknown AS (
    SELECT aircraftregistration, count(*) AS reports FROM {{unknown_aircraft_reject_log}}
    WHERE aircraftregistration IS NOT NULL GROUP BY ALL
), near AS (
    SELECT aircraftregistration, aircraft_reg_code, if(a.word = b.word, 0, 1) AS distance
    FROM unknown JOIN shortened a ON a.text = aircraftregistration,
         aircraft_lookup JOIN shortened b ON b.text = aircraft_reg_code
    WHERE a.word = b.word OR list_contains(a.less_one, b.word) OR list_contains(b.less_one, a.word)
       OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.less_one, b.less_one)], true)
    QUALIFY distance = min(distance) OVER (PARTITION BY aircraftregistration)
)
SELECT aircraftregistration, reports, distance, count(aircraft_reg_code) AS candidates,
       if(candidates = 1, min(aircraft_reg_code), NULL) AS suggestion
FROM unknown LEFT JOIN near USING (aircraftregistration)
GROUP BY aircraftregistration, reports, distance

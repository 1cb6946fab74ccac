SELECT month_code, count(*) AS raw_rows,
       count(*) FILTER (cancelled) AS cancelled_rows,
       count(*) FILTER (NOT cancelled AND NOT completed) AS incomplete_rows,
       count(*) FILTER (overlapped) AS overlap_rows,
       count(*) FILTER (completed AND NOT overlapped) AS flown_rows,
       count(*) FILTER (NOT cancelled AND actualdeparture > actualarrival) AS swapped_rows,
       count(*) FILTER (NOT overlapped AND late >= 21600000000) AS very_late_rows,
       sum(if(overlapped, micros, 0)) / 36e8 AS overlap_hours,
       sum(if(overlapped, 0, micros)) / 36e8 AS flown_hours
FROM {{screened_flights}}
GROUP BY ALL

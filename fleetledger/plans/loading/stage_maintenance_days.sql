SELECT aircraft_id, month_code, count(*) AS slots,
       sum(programmed_micros) / 864e8 AS adoss, sum(other_micros) / 864e8 AS adosu
FROM {{measured_slots}}
WHERE aircraft_id IS NOT NULL
GROUP BY ALL

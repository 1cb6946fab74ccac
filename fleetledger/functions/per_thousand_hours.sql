-- Reports per 1,000 hours, given reports and microseconds.
{{nearest_integer | $1::HUGEINT * 3600000000000 | $2}}

-- The integer nearest to the quotient of two integers, halves away from zero; null for a divisor of 0.
(sign($1) * sign($2) * ((2 * abs($1::HUGEINT) + abs($2::HUGEINT)) // nullif(2 * abs($2::HUGEINT), 0)))::BIGINT

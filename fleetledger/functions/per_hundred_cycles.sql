{{nearest_integer | 100 * $1 | $2}}

"""Business reports. Each takes a mart; reports with masked columns also take the callers' roles.

Ratios are rounded once, half away from zero, and are null when the denominator is zero. A rank is 1
plus the number of rows with a greater value. Refunds are attributed to the original sale date.
"""

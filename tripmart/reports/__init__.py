"""Reports and dashboard data.

Reports aggregate trips by key before joining dimension labels onto the small result. This avoids
join skew, even when one zone accounts for a third of all trips.
"""

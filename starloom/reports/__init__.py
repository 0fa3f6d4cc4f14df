"""Analytical reports on revenue, stores, films, inventory, returns and customers.

Unless a report says otherwise, every payment is counted once, including refunds and duplicate submissions, and rows
with no matching store are grouped under a null store. Reports aggregate before computing ranks or running totals,
so the size of a standard window partition is always bounded by the number of dates, stores or staff members.
"""

"""Reports on readmissions, risk, labs and load health, implemented as DataFrame transformations.

Summary reports are sorted for readability. Results with one row per admission, patient or pair are left unsorted,
because the sort would be their most expensive step.
"""

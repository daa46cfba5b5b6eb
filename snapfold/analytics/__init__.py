"""Reports on order snapshots, implemented as DataFrame transformations.

``snapfold.models.snapshots`` defines an order's version ordering, current state and history.
String comparisons are always exact, monetary amounts are in cents and calendar periods are in UTC.
"""

"""Reconciliation logic, implemented as DataFrame transformations.

``source`` is always a table of extract rows and ``target`` the processed table. A variance is source minus
target.
"""

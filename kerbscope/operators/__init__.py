"""Generic, domain-independent DataFrame operators.

Two conventions apply throughout the package. ``by`` names the grouping columns that split the input
into independent groups, all processed in one job. ``rows`` is a guaranteed upper bound on a table's
row count, such as the count of a checkpoint; it lets an operator choose a cheaper plan for a small
table and never changes the result.
"""

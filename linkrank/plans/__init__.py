"""Query plan utilities shared by the operators: adjacency lists, skew joins, row numbering and lineage truncation."""

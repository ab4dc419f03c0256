"""Jobs that store tables: loads, refreshes, numbering and physical layout."""

"""Reading raw extracts and publishing landed tables and marts."""

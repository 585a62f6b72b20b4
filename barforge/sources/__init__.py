"""Reading vendor data, and storing tables in files, the catalog and relational warehouses."""

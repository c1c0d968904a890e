SELECT DISTINCT domain FROM domain_table

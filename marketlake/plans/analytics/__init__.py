"""Cross-domain reports: revenue, customers, satisfaction, geography and market baskets."""

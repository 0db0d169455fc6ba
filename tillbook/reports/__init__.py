"""Reports on sales, profit, deliveries, customers and stock."""

"""Business reports on revenue, customers, warranty claims and product history."""

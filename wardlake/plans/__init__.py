"""End-to-end jobs that stage deliveries, load the warehouse and publish reports."""

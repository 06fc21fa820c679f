"""Reports on sales, traffic, clients, mailings and campaigns."""

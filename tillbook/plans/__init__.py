"""Business logic shared by jobs, checks, reports and streams."""

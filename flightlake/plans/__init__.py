"""End-to-end plans: how the layers chain together for batch jobs."""

"""Business reports. Each takes a `Star`, so it runs on raw tables or a built warehouse."""

"""Models of item behaviour, used to prioritize items for inspection."""

"""Reports over the events table: channels, campaigns, orders, sessions and visitors."""

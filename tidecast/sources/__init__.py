"""Input table readers and the warehouse tables that jobs write to."""

"""Data sources and sinks: input tables, landed archives, warehouse tables and the CSV export."""

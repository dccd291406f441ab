"""Sources and sinks: landed tables, raw JSON deliveries, warehouse tables."""

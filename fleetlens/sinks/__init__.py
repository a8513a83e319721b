"""Writers: warehouse tables, CSV exports, databases and documents."""

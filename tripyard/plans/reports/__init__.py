"""Reports on trips, zones, routes and demand."""

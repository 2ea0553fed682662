"""Jobs that normalise paginated JSON API responses into relational tables."""

"""Data quality audits of raw trips: invalid values, duplicate keys, late arrivals and refunds."""

"""DataFrame transformations that process all symbols at once, with no clock or filesystem reads."""
